"""Score households with stored models: their segment, with who moved, and their risk to stop buying."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import lapse
from basketry.operators.household import HH
from basketry.operators.scoring import SEG, nearest_segments, segment_model
from basketry.plans import outputs
from basketry.session import checkpointed

MODEL = "segment_model"


def store_model(features: DataFrame, segments: DataFrame, names: list[str], out_dir: str) -> None:
    """Write the model of a labelled household table as the newest one below ``out_dir``."""
    outputs.write_committed(segment_model(features, segments, names), out_dir, MODEL)


def segment_moves(earlier: DataFrame, current: DataFrame, out_dir: str) -> DataFrame:
    """Segment and distance of every household now, and its segment by its ``earlier`` measures.

    Both are scored with the model stored below ``out_dir``; households that are
    new since then have no previous segment.
    """
    model = outputs.read_committed(current.sparkSession, out_dir, MODEL)
    before = nearest_segments(earlier, model).select(HH, F.col(SEG).alias("previous_segment_id"))
    return nearest_segments(current, model).join(before, HH, "left")


def household_lapse_risk(spark: SparkSession, txn: DataFrame, folder: str) -> DataFrame:
    """Lapse risk of every household active eight weeks before the end of the table, and at its end.

    The model learns from weeks whose outcome was known at the earlier date, so that date's scores can be
    compared with what came.  It is stored as ``<folder>/model``, and ``<folder>/quality.json`` tells how good those
    scores were: the area under the ROC curve and that of ordering by the weeks since the last purchase, the mean
    squared error and that of giving everyone the true share.
    """
    last = txn.agg(F.max("WEEK_NO")).first()[0]
    if last is None:
        return spark.createDataFrame(
            [], f"{HH} bigint, as_of_week int, weeks_since int, lapsed boolean, lapse_risk double")
    known = last - lapse.LAPSE_WEEKS
    past = [w for w in range(known - lapse.LAPSE_WEEKS, known - 6 * lapse.LAPSE_WEEKS, -lapse.LAPSE_WEEKS) if w > 0]
    signs = checkpointed(lapse.lapse_signs(txn, [*past, known, last]))
    model = lapse.train_lapse_model(signs.where(F.col("as_of_week") < known))
    if model:
        model.save(f"{folder}/model")
    scored = checkpointed(lapse.lapse_risk(signs.where(F.col("as_of_week") >= known), model))
    seen, lapsed = scored.where(F.col("as_of_week") == known), F.col("lapsed").cast("double")
    quality = seen.agg(F.avg(F.pow(F.col("lapse_risk") - lapsed, F.lit(2))).alias("error"),
                       F.var_pop(lapsed).alias("error_of_share")).first().asDict()
    for name, score in (("auc", "lapse_risk"), ("auc_of_weeks_since", "weeks_since")):
        quality[name] = lapse.ranking_quality(seen, score).first()["auc"]
    outputs.write_text(spark, f"{folder}/quality.json", json.dumps(quality))
    outcome = F.when(F.col("as_of_week") == known, F.col("lapsed")).alias("lapsed")
    return scored.select(HH, "as_of_week", "weeks_since", outcome, "lapse_risk")
