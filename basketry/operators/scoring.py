"""A segment model that is stored once and assigns households without a refit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.clustering import feature_moments, standardize
from basketry.operators.household import HH

SEG = "segment_id"


def segment_model(features: DataFrame, segments: DataFrame, names: list[str]) -> DataFrame:
    """One row per segment: its mean z-vector, with the measures' means and deviations."""
    moments = feature_moments(features, names)
    centres = (standardize(features, names, moments).join(segments.select(HH, SEG), HH)
               .groupBy(SEG).agg(F.array(*[F.avg(n) for n in names]).alias("centre")))
    return centres.select(
        SEG, "centre", F.array(*map(F.lit, names)).alias("measures"),
        F.array(*[F.lit(float(moments[n][0])) for n in names]).alias("means"),
        F.array(*[F.lit(float(moments[n][1])) for n in names]).alias("deviations"))


def nearest_segments(features: DataFrame, model: DataFrame) -> DataFrame:
    """The segment whose centre is nearest to each household, the smaller id on ties, and the distance.

    The model has one row per segment, so its numbers become constants of a projection.
    """
    rows = model.collect()
    if not rows:
        return features.select(HH, F.lit(None).cast("int").alias(SEG), F.lit(None).cast("double").alias("distance"))
    names = rows[0]["measures"]
    z = standardize(features, names, dict(zip(names, zip(rows[0]["means"], rows[0]["deviations"]))))
    distances = []
    for row in rows:
        squares = [F.pow(F.col(n) - F.lit(c), F.lit(2.0)) for n, c in zip(names, row["centre"])]
        distances.append(F.struct(F.sqrt(sum(squares, F.lit(0.0))).alias("distance"),
                                  F.lit(row[SEG]).cast("int").alias(SEG)))
    best = z.select(HH, F.array_min(F.array(*distances)).alias("best"))
    return best.select(HH, f"best.{SEG}", "best.distance")
