"""Structured Streaming jobs over arriving transaction rows and answer attempts.

Sources are folders that receive Parquet files over time.  Every job keeps its
progress in a checkpoint folder, so it can be stopped at any moment and
started again without losing or doubling rows.  An aggregate is kept as parts: each
micro-batch is reduced to sums, counts and maxima that can be merged, and
committed once (see :mod:`basketry.plans.outputs`), and parts are merged as they pile up.
Its table merges what is committed so far, so all its columns are from the same moment, a late row updates
its household or week however late it is, and a batch costs what it holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.answers import with_verdicts
from basketry.operators.household import HH, distinct_products
from basketry.plans import outputs
from basketry.sources.tables import REQUIRED_COLUMNS, SourceSchemaError, declared_schema


def transaction_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Transaction rows arriving as Parquet files below ``source``, with the
    declared column types."""
    reader = spark.readStream.schema(declared_schema("transaction_data"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def check_stream_schema(spark: SparkSession, source: str) -> None:
    """Fail before starting when the arrived files lack required columns."""
    present = set(spark.read.parquet(source).columns)
    missing = [c for c in REQUIRED_COLUMNS["transaction_data"] if c not in present]
    if missing:
        raise SourceSchemaError("transaction stream lacks columns: " + ", ".join(missing))


def _parts_sink(base: str, name: str, reduced: Callable[[DataFrame], DataFrame],
                merged: Callable[[DataFrame], DataFrame]):
    """foreachBatch writer: the reduced micro-batch as one committed part, once; many parts are merged."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        epoch = f"{epoch_id:020d}-"
        if not any(run.startswith(f"run-{epoch}") for run in outputs.committed_runs(batch.sparkSession, base, name)):
            outputs.write_committed(reduced(batch), base, name, run_id=f"{epoch}{uuid.uuid4().hex[:12]}")
        outputs.merge_parts(batch.sparkSession, base, name, merged)
    return write


def _run(query) -> None:
    handle = query.trigger(availableNow=True).start()
    handle.awaitTermination()
    if handle.exception() is not None:
        raise handle.exception()


def ingest_transactions(spark: SparkSession, source: str, target: str, checkpoint: str,
                        files_per_batch: int | None = None) -> None:
    """Append arriving rows to the Parquet table ``target``, unchanged.

    The file sink records each micro-batch in its own log together with the
    checkpoint, so only whole batches become visible and a restarted job
    neither skips nor repeats a batch.
    """
    check_stream_schema(spark, source)
    stream = transaction_stream(spark, source, files_per_batch)
    _run(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", target).outputMode("append"))


def _aggregate_stream(spark: SparkSession, source: str, out: str, name: str, checkpoint: str,
                      files_per_batch: int | None, reduced: Callable[[DataFrame], DataFrame],
                      merged: Callable[[DataFrame], DataFrame]) -> None:
    check_stream_schema(spark, source)
    _run(transaction_stream(spark, source, files_per_batch).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(_parts_sink(out, name, reduced, merged)))


def household_spend_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           files_per_batch: int | None = None) -> None:
    """Keep spend, lines, baskets, last day and last arrival per household, in parts per basket."""
    def reduced(batch: DataFrame) -> DataFrame:
        return batch.groupBy(HH, "BASKET_ID").agg(
            F.sum("SALES_VALUE").alias("spend"), F.count(F.lit(1)).alias("lines"),
            F.max("DAY").alias("last_day"), F.max("ingested_at").alias("last_ingested_at"))

    def merged(parts: DataFrame) -> DataFrame:
        return parts.groupBy(HH, "BASKET_ID").agg(
            F.sum("spend").alias("spend"), F.sum("lines").alias("lines"), F.max("last_day").alias("last_day"),
            F.max("last_ingested_at").alias("last_ingested_at"))
    _aggregate_stream(spark, source, out, "household_baskets", checkpoint, files_per_batch, reduced, merged)


def household_spend_table(spark: SparkSession, out: str) -> DataFrame:
    """One row per household, of all rows that have arrived."""
    return outputs.read_all_committed(spark, out, "household_baskets").groupBy(HH).agg(
        F.sum("spend").alias("total_spend"), F.sum("lines").alias("n_lines"),
        F.count_distinct("BASKET_ID").alias("n_baskets"), F.max("last_day").alias("last_day"),
        F.max("last_ingested_at").alias("last_ingested_at"))


def weekly_department_stream(spark: SparkSession, source: str, product: DataFrame, out: str,
                             checkpoint: str, files_per_batch: int | None = None) -> None:
    """Keep spend, lines and distinct households per week and department.

    Lines are added up per product before they meet the product table.
    """
    products = distinct_products(product)
    sums = F.sum("spend").alias("spend"), F.sum("lines").alias("lines")

    def reduced(batch: DataFrame) -> DataFrame:
        lines = batch.groupBy("WEEK_NO", "PRODUCT_ID", HH).agg(F.sum("SALES_VALUE").alias("spend"),
                                                               F.count(F.lit(1)).alias("lines"))
        department = F.coalesce(F.col("product_department"), F.lit("UNKNOWN")).alias("department")
        return lines.join(products, "PRODUCT_ID", "left").groupBy("WEEK_NO", department, HH).agg(*sums)

    def merged(parts: DataFrame) -> DataFrame:
        return parts.groupBy("WEEK_NO", "department", HH).agg(*sums)
    _aggregate_stream(spark, source, out, "week_departments", checkpoint, files_per_batch, reduced, merged)


def weekly_department_table(spark: SparkSession, out: str) -> DataFrame:
    """One row per week and department, of all rows that have arrived."""
    return outputs.read_all_committed(spark, out, "week_departments").groupBy("WEEK_NO", "department").agg(
        F.sum("spend").alias("spend"), F.sum("lines").alias("n_lines"), F.count_distinct(HH).alias("n_households"))


ANSWER_SCHEMA = ("question_id BIGINT, attempt INT, answered_at TIMESTAMP, context STRING, "
                 "answer STRING, retrieved_segment_ids ARRAY<INT>")


def answer_guardrail_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                            files_per_batch: int | None = None) -> None:
    """Check the numbers of each answer attempt as attempts arrive.

    Repeated deliveries of one (question_id, attempt) are dropped in state,
    across micro-batches and restarts; verdicts are appended to ``target``.
    """
    reader = spark.readStream.schema(ANSWER_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source).dropDuplicates(["question_id", "attempt"])
    verdicts = with_verdicts(stream).select("question_id", "attempt", "numbers_found", "unsupported",
                                            "validated")
    _run(verdicts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .option("path", target).outputMode("append"))
