"""Training shards that each hold the corpus mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _row_numbers(counted: DataFrame, rows: DataFrame, group: list[str], order: list) -> DataFrame:
    """``rows`` with ``rank`` from 0 within ``group`` and ``total``, the size of the group.

    Both tables carry ``bucket``, which follows the order; ``counted`` only has to
    hold the same buckets as often.  Rows are sorted within a bucket and the
    buckets before it are added from their counts, so no task sees a group whole.
    """
    counts = counted.groupBy(*group, "bucket").count()
    before = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "bucket",
                            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"),
                            F.sum("count").over(Window.partitionBy(*group)).alias("total"))
    inside = F.row_number().over(Window.partitionBy(*group, "bucket").orderBy(*order)) - 1
    return (rows.withColumn("inside", inside).join(offsets, [*group, "bucket"])
            .withColumn("rank", F.col("before") + F.col("inside")).drop("before", "inside", "bucket"))


def _fraction() -> Column:
    """Rank over source size; each source starts elsewhere, so that equal sizes don't move in step."""
    start = F.pmod(F.xxhash64("none", "source"), F.lit(1000)) / 1000
    return (F.col("rank") + start) / F.col("total")


def interleaved_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       source_col: str = "source", shards: int = 24, seed: int = 42,
                       buckets: int = 1024) -> DataFrame:
    """Place every document in one of ``shards`` shards with the same mixture of sources.

    The rows of each source are shuffled by a seeded hash and ranked; all rows
    are then ordered by rank over source size, which spreads every source evenly,
    and cut into shards whose row counts differ by one at most.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``law`` (``rows``), ``shard``, ``slot`` (the place within the shard, without
    gaps) and ``grown_shard`` (null: the law says nothing of other shard counts).

    One row per input row, repeated rows included.  Null texts count as empty and
    rows without a source as a source of their own.
    """
    def keyed(*more: Column) -> DataFrame:
        rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("given"), *more)
        return rows.select("*", F.coalesce("given", F.lit("")).alias("source"), F.isnull("given").alias("none"),
                           F.xxhash64(F.lit(seed), "id").alias("draw")).withColumn(
            "bucket", F.pmod("draw", F.lit(buckets)))

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    keys = keyed()
    rows = keyed((F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    group = ["source", "none"]
    spread = F.floor(_fraction() * buckets)
    ranked = _row_numbers(keys, keys, group, ["draw"]).select(spread.alias("bucket"))
    placed = _row_numbers(keys, rows, group, ["draw", "id", "text_crc32", "size"]).select(
        "id", "size", "text_crc32", "source", "none", "rank", _fraction().alias("part"), spread.alias("bucket"))
    lined = _row_numbers(ranked, placed.withColumnRenamed("rank", "own"), [],
                         ["part", "source", "none", "own"])
    shard = F.expr(f"rank * {shards} div total")
    return lined.withColumn("shard", shard).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
