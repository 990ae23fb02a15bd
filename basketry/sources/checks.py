"""Checking that the retail sources exist and carry their required columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.tables import REQUIRED_COLUMNS, SOURCE_TABLES, SourceSchemaError, read_table


def missing_columns(df: DataFrame, name: str) -> list[str]:
    present = set(df.columns)
    return [c for c in REQUIRED_COLUMNS[name] if c not in present]


def check_sources(spark: SparkSession, data_dir: str, names=SOURCE_TABLES,
                  count_rows: bool = True) -> list[tuple[str, list[str], int | None]]:
    """(table, missing columns, row count) per source; raises one error that
    names every absent table, or every table with its missing columns."""
    frames, absent = {}, []
    for name in names:
        try:
            frames[name] = read_table(spark, data_dir, name)
        except SourceSchemaError:
            absent.append(name)
    if absent:
        raise SourceSchemaError("missing source tables: " + ", ".join(absent))
    report = [(name, missing_columns(frames[name], name)) for name in names]
    bad = [(n, m) for n, m in report if m]
    if bad:
        raise SourceSchemaError("missing required columns: " + "; ".join(
            f"{n}: {', '.join(m)}" for n, m in bad))
    return [(n, m, frames[n].count() if count_rows else None) for n, m in report]


def source_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per source: its missing required columns (none when it passes)
    and its row count.  Fails before returning if anything is missing."""
    rows = check_sources(spark, data_dir)
    return spark.createDataFrame(rows, "table_name string, missing array<string>, row_count bigint")


def column_contents(table: DataFrame) -> DataFrame:
    """Per column of a table its ``n_null`` and ``n_distinct`` (values that aren't NULL; 0 and -0 are one).

    Every column is read by itself and reduced to its values before they are counted.
    """
    missing = F.coalesce(F.sum(F.when(F.isnull("value"), F.col("count"))), F.lit(0)).alias("n_null")
    return reduce(DataFrame.unionAll, [
        table.groupBy(F.col(f"`{name}`").alias("value")).count().agg(
            F.lit(name).alias("column_name"), missing, F.count("value").alias("n_distinct"))
        for name in table.columns])
