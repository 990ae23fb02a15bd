"""Which active households are about to stop buying."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.household import HH

ACTIVE_WEEKS, LAPSE_WEEKS, HABIT_WEEKS = 12, 8, 26
SIGNS = ["weeks_since", "rate", "silence", "surprise"]


def lapse_signs(txn: DataFrame, weeks: list[int]) -> DataFrame:
    """What can be told at the end of each of ``weeks`` about the households active then.

    Signs are the weeks since the last purchase, the share of weeks with one, how likely eight weeks
    without one are at that rate, and how likely the present break is.  ``lapsed`` tells what came after;
    it means nothing for weeks whose future isn't in the table.
    """
    week, now = F.col("WEEK_NO"), F.col("as_of_week")
    bought = txn.select(HH, "WEEK_NO").distinct().withColumn(
        "as_of_week", F.explode(F.array(*[F.lit(w) for w in weeks]).cast("array<int>")))
    known = bought.groupBy(HH, "as_of_week").agg(
        F.max(F.when(week <= now, week)).alias("latest"), F.min("WEEK_NO").alias("first"),
        F.count_if(week.between(now - HABIT_WEEKS + 1, now)).alias("bought"),
        (F.count_if(week.between(now + 1, now + LAPSE_WEEKS)) == 0).alias("lapsed")).where(
        F.col("latest") > now - ACTIVE_WEEKS)
    since = (now - F.col("latest")).cast("int")
    # one more week without a purchase keeps rates below 1
    rate = F.col("bought") / (F.least(F.lit(HABIT_WEEKS), now - F.col("first") + 1) + 1)
    return known.select(HH, "as_of_week", since.alias("weeks_since"), rate.alias("rate"),
                        F.pow(1 - rate, F.lit(LAPSE_WEEKS)).alias("silence"),
                        F.pow(1 - rate, since).alias("surprise"), "lapsed")


def _vectors(signs: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=SIGNS, outputCol="signs").transform(signs)


def train_lapse_model(signs: DataFrame) -> LogisticRegressionModel | None:
    """A logistic regression on past weeks; None unless some households lapsed and some did not."""
    rows = signs.withColumn("label", F.col("lapsed").cast("double"))
    if rows.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(featuresCol="signs", regParam=1e-4).fit(_vectors(rows))


def lapse_risk(signs: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """``signs`` with ``lapse_risk``, the learned probability of lapsing (0.5 without a model)."""
    if model is None:
        return signs.withColumn("lapse_risk", F.lit(0.5))
    scored = model.transform(_vectors(signs))
    return scored.select(*signs.columns, F.round(vector_to_array("probability")[1], 9).alias("lapse_risk"))


def ranking_quality(scored: DataFrame, score: str) -> DataFrame:
    """Area under the ROC curve of ordering by ``score`` (ties count half), in one row; NULL without both outcomes."""
    by_score = scored.groupBy(F.round(score, 4).alias("score")).agg(
        F.count_if("lapsed").alias("yes"), F.count_if(~F.col("lapsed")).alias("no"))
    below = F.sum("no").over(Window.orderBy("score")) - F.col("no") / 2
    return by_score.withColumn("wins", F.col("yes") * below).agg(
        F.try_divide(F.sum("wins"), F.sum("yes") * F.sum("no")).alias("auc"))
