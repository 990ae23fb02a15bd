"""What campaigns added: fair test groups beforehand, matched comparisons afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.household import HH, households
from basketry.operators.personalize import Z_95, campaign_ids, pooled_stats
from basketry.session import checkpointed

SEG = "segment_id"
RANGES = 1000


def places_by_spend(spend: DataFrame, ranges: int = RANGES) -> DataFrame:
    """``spend`` (household_key, segment_id, total_spend) with ``place``, from 1 for the segment's highest.

    Ties go to the smaller household key.  Approximate quantiles cut each segment into ranges; only a
    range is sorted at a time, and the households of the ranges above are added from their counts.
    """
    shares = F.array(*[F.lit(k / ranges) for k in range(1, ranges)])
    edges = spend.groupBy(SEG).agg(
        F.array_distinct(F.percentile_approx("total_spend", shares, 10 * ranges)).alias("edges"))
    above = F.size(F.filter("edges", lambda edge: edge > F.col("total_spend")))
    dealt = checkpointed(spend.join(edges, SEG).select(*spend.columns, above.alias("range")))
    before = Window.partitionBy(SEG).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(SEG, "range").count().select(
        SEG, "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(SEG, "range").orderBy(F.desc("total_spend"), HH))
    return (dealt.withColumn("inside", inside).join(counts, [SEG, "range"])
            .select(*spend.columns, (F.col("before") + F.col("inside")).alias("place")))


def campaign_test_groups(txn: DataFrame, segments: DataFrame, seed: int = 42) -> DataFrame:
    """Split the households into a treatment and a control group that are alike in segment and spend.

    Within a segment, neighbours by total spend form a pair, and chance decides which of the two is
    treated.  The draw depends on the seed and the pair only, so it can be repeated.
    """
    spend = txn.groupBy(HH).agg(F.round(F.sum("SALES_VALUE"), 2).alias("total_spend"))
    placed = places_by_spend(segments.select(HH, SEG).join(spend, HH))
    pair = F.expr("(place + 1) div 2")
    first_treated = F.xxhash64(F.lit(seed), SEG, pair).bitwiseAND(F.lit(1)) == 0
    treated = first_treated == (F.col("place") % 2 == 1)
    return placed.select(HH, SEG, pair.cast("int").alias("pair_no"), "total_spend",
                         F.when(treated, "treatment").otherwise("control").alias("test_group"))


def spend_around_campaigns(txn: DataFrame, campaign_desc: DataFrame) -> DataFrame:
    """Every household and campaign with ``spend`` in its days and ``prior``, cents spent in as many days before."""
    length = F.col("END_DAY") - F.col("START_DAY") + 1
    days = campaign_desc.select(F.col("CAMPAIGN").alias("campaign"), "START_DAY",
                                F.explode(F.sequence(F.col("START_DAY") - length, "END_DAY")).alias("DAY"))
    daily = txn.groupBy(HH, "DAY").agg(F.sum("SALES_VALUE").alias("day_spend"))
    during = F.col("DAY") >= F.col("START_DAY")
    spent = daily.join(days, "DAY").groupBy(HH, "campaign").agg(
        F.sum(F.when(during, F.col("day_spend"))).alias("spend"),
        F.round(F.sum(F.when(~during, F.col("day_spend"))) * 100).cast("long").alias("prior"))
    campaigns = F.array(*[F.lit(c) for c in campaign_ids(campaign_desc)]).cast("array<int>")
    everyone = households(txn).withColumn("campaign", F.explode(campaigns))
    return everyone.join(spent, [HH, "campaign"], "left").fillna(0, ["spend", "prior"])


def campaign_matched_effect(txn: DataFrame, campaign_table: DataFrame, campaign_desc: DataFrame,
                            segments: DataFrame) -> DataFrame:
    """What recipients spent more than households of their segment that had spent the same before.

    A recipient is compared with the mean of those without the campaign whose prior spend is closest,
    all of them on ties.  Households with the same prior spend have the same matches, so only one row per
    segment, campaign and prior amount is ordered, however many households there are.
    """
    received = campaign_table.select(HH, F.col("CAMPAIGN").alias("campaign"), F.lit(True).alias("received")).distinct()
    panel = (spend_around_campaigns(txn, campaign_desc).join(segments.select(HH, SEG), HH)
             .join(received, [HH, "campaign"], "left"))
    treated = F.when(F.col("received"), F.col("spend"))
    control = F.when(F.col("received").isNull(), F.col("spend"))
    amounts = panel.groupBy(SEG, "campaign", "prior").agg(
        F.count(treated).alias("treated_n"), F.avg(treated).alias("treated_mean"), F.var_samp(treated).alias("var"),
        F.count(control).alias("n"), F.sum(control).alias("total"))
    known = F.when(F.col("n") > 0, F.struct("prior", "n", "total"))
    group = Window.partitionBy(SEG, "campaign")
    for name, order in (("below", F.col("prior")), ("above", F.desc("prior"))):
        so_far = group.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        amounts = amounts.withColumn(name, F.last(known, ignorenulls=True).over(so_far))
    down, up = F.col("prior") - F.col("below.prior"), F.col("above.prior") - F.col("prior")
    nearest = F.least(down, up)

    def of_nearest(field: str) -> F.Column:
        low = F.when(down == nearest, F.col(f"below.{field}")).otherwise(0)
        return low + F.when((up == nearest) & (up > 0), F.col(f"above.{field}")).otherwise(0)

    matched = amounts.where("treated_n > 0").select(
        SEG, "campaign", "treated_n", "treated_mean", "var",
        (of_nearest("total") / of_nearest("n")).alias("matched_mean"), nearest.alias("gap")).where("gap is not null")
    n = F.col("treated_n")
    effects = pooled_stats(matched.select(SEG, "campaign", "treated_n", (F.col("treated_mean") - F.col("matched_mean"))
                                          .alias("treated_mean"), F.col("var").alias("treated_var")),
                           [SEG, "campaign"], sides=("treated",)).select(
        SEG, "campaign", F.col("treated_mean").alias("effect"), F.coalesce("treated_var", F.lit(0.0)).alias("var"))
    means = matched.groupBy(SEG, "campaign").agg(F.sum(n).alias("treated_n"), *[
        (F.sum(n * F.col(c)) / F.sum(n)).alias(c) for c in ("treated_mean", "matched_mean", "gap")])
    half = Z_95 * F.sqrt(F.col("var") / n)
    return means.join(effects, [SEG, "campaign"]).select(
        SEG, "campaign", "treated_n", "treated_mean", "matched_mean", "effect",
        (F.col("effect") - half).alias("ci_lower"), (F.col("effect") + half).alias("ci_upper"), (F.col("gap") / 100).alias("mean_gap"))
