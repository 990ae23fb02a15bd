"""Streamed aggregates equal the batch result after stops, late rows and repeated deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.sources.tables import SourceSchemaError, declared_schema
from basketry.streaming import transactions as st


def arrive(spark, folder, part, lines):
    """``lines``: household, basket, day, product, spend, second of arrival."""
    rows = [(h, b, d, p, 1, v, 1, 0.0, 0, d // 7 + 1, 0.0, 0.0, None) for h, b, d, p, v, _ in lines]
    frame = spark.createDataFrame(rows, declared_schema("transaction_data"))
    frame.withColumn("ingested_at", F.timestamp_seconds(F.lit(max(x[5] for x in lines)))).write.parquet(f"{folder}/{part}")


def test_aggregates_stay_current_over_stops_and_late_rows(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    product = spark.createDataFrame([(5, "DELI", "b", "c"), (5, "DELI", "b", "c"), (6, None, "b", "c")],
                                    "PRODUCT_ID bigint, DEPARTMENT string, BRAND string, COMMODITY_DESC string")

    def run():
        st.household_spend_stream(spark, f"{source}/*", out, str(tmp_path / "c1"))
        st.weekly_department_stream(spark, f"{source}/*", product, out, str(tmp_path / "c2"))
        spend = {tuple(r)[:5] for r in st.household_spend_table(spark, out).collect()}
        weeks = {tuple(r) for r in st.weekly_department_table(spark, out).collect()}
        return spend, weeks

    arrive(spark, source, "a", [(1, 10, 8, 5, 2.0, 60), (1, 10, 8, 5, 2.0, 60), (2, 20, 9, 6, 1.0, 60)])
    first = run()
    assert first == ({(1, 4.0, 2, 1, 8), (2, 1.0, 1, 1, 9)}, {(2, "DELI", 4.0, 2, 1), (2, "UNKNOWN", 1.0, 1, 1)})
    assert run() == first
    arrive(spark, source, "b", [(1, 10, 1, 7, 0.5, 90), (2, 21, 8, 5, None, 90)])
    assert run() == ({(1, 4.5, 3, 1, 8), (2, 1.0, 2, 2, 9)},
                     {(1, "UNKNOWN", 0.5, 1, 1), (2, "DELI", 4.0, 3, 2), (2, "UNKNOWN", 1.0, 1, 1)})


def test_a_batch_that_is_delivered_again_counts_once(spark, tmp_path):
    write = st._parts_sink(str(tmp_path), "parts", lambda batch: batch, lambda parts: parts)
    for _ in range(2):
        write(spark.range(3), 7)
    assert st.outputs.read_all_committed(spark, str(tmp_path), "parts").count() == 3


def test_parts_are_merged_as_they_pile_up(spark, tmp_path):
    base = str(tmp_path)

    def merged(parts):
        return parts.groupBy("key").agg(F.sum("n").alias("n"))

    for batch in range(1, 15):
        part = spark.range(3).selectExpr("id key", "1L n")
        st.outputs.write_committed(part, base, "parts", run_id=f"{batch:020d}-x")
        st.outputs.merge_parts(spark, base, "parts", merged, most=3)
        live = st.outputs.live_parts(spark, base, "parts")
        assert len(live) <= 6
        rows = merged(st.outputs.read_all_committed(spark, base, "parts")).collect()
        assert {tuple(r) for r in rows} == {(k, batch) for k in range(3)}
    assert sum(run.startswith("run-level2") for run in live) == 1


def test_a_missing_column_stops_the_job(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "in" / "a"))
    with pytest.raises(SourceSchemaError, match="BASKET_ID"):
        st.household_spend_stream(spark, str(tmp_path / "in" / "*"), str(tmp_path), str(tmp_path / "c"))
