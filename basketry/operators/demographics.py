"""Survey answers per household: one record per household, and one-hot flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.household import HH
from basketry.sources.tables import DEMOGRAPHIC_COLUMNS


def _null_last_key(columns: list[str]) -> F.Column:
    parts = []
    for c in columns:
        parts += [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]
    return F.struct(*parts)


def demographic_records(demographics: DataFrame) -> DataFrame:
    """One demographic record per household, with how many source rows it had.

    Where a household repeats, its row smallest by the seven answers in order
    (NULLs last, binary text order) is kept.  Values stay exactly as stored.
    """
    kept = demographics.groupBy(HH).agg(
        F.min(_null_last_key(DEMOGRAPHIC_COLUMNS)).alias("k"),
        F.count(F.lit(1)).alias("n_source_rows"))
    return kept.select(HH, *[F.col(f"k.{c}").alias(c) for c in DEMOGRAPHIC_COLUMNS],
                       F.col("n_source_rows").cast("long").alias("n_source_rows"))


def demographic_levels(records: DataFrame) -> list[tuple[str, str]]:
    """The distinct (column, value) answers present, sorted; a short level list."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                      for c in DEMOGRAPHIC_COLUMNS])
    levels = (records.select(F.inline(pairs)).where(F.col("value").isNotNull())
              .distinct().collect())
    order = {c: i for i, c in enumerate(DEMOGRAPHIC_COLUMNS)}
    return sorted(((r["column"], r["value"]) for r in levels), key=lambda t: (order[t[0]], t[1]))


def demographic_onehot(population: DataFrame, demographics: DataFrame) -> DataFrame:
    """One row per household and answer level: flag 1 when the household's kept
    record holds that value, else 0 (households without a survey row get 0).

    The level list comes from the data; it is small (answers per question),
    so it is fetched once and the flags are plain column expressions.
    """
    records = demographic_records(demographics)
    levels = demographic_levels(records)
    joined = population.select(HH).join(records, HH, "left")
    if not levels:
        return joined.select(HH, F.lit(None).cast("string").alias("column_name"),
                             F.lit(0).alias("flag")).where(F.lit(False))
    flags = F.array(*[
        F.struct(F.lit(f"{c}_{v}").alias("column_name"),
                 F.when(F.col(c) == F.lit(v), F.lit(1)).otherwise(F.lit(0)).alias("flag"))
        for c, v in levels])
    return joined.select(HH, F.inline(flags))


def demographic_wide(population: DataFrame, demographics: DataFrame) -> DataFrame:
    """The one-hot flags as one int column per level, households without a row at 0."""
    records = demographic_records(demographics)
    levels = demographic_levels(records)
    joined = population.select(HH).join(records, HH, "left")
    return joined.select(HH, *[
        F.when(F.col(c) == F.lit(v), F.lit(1)).otherwise(F.lit(0)).alias(f"{c}_{v}")
        for c, v in levels])

