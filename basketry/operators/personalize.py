"""Segment-level product lift and recommendations, campaign spend and uplift.

Segments are any table ``(household_key, segment_id)`` with one row per
household of the population.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.household import HH, distinct_products, households
from basketry.session import checkpointed

SEG = "segment_id"
MIN_SEGMENT_BUYERS = 10
MIN_POPULATION_RATE = 0.001
TOP_PRODUCTS = 10
Z_95 = 1.96


def segment_sizes_with_base(segments: DataFrame) -> DataFrame:
    """Households per segment plus the population size on every row (k rows)."""
    sizes = segments.groupBy(SEG).agg(F.count(F.lit(1)).alias("segment_size"))
    return sizes.withColumn("population_size", F.sum("segment_size").over(Window.partitionBy()))


def segment_name(col: F.Column) -> F.Column:
    """The default segment name: 'Segment <id>'."""
    return F.concat(F.lit("Segment "), col.cast("string"))


def product_lift(txn: DataFrame, segments: DataFrame,
                 min_buyers: int = MIN_SEGMENT_BUYERS,
                 min_rate: float = MIN_POPULATION_RATE) -> DataFrame:
    """Buyers, purchase rates and lift of every (segment, product) with a buyer.

    A buyer is a household with at least one line of the product.  The
    (household, product) pairs are de-duplicated once; both buyer counts are
    then plain counts over those pairs.  lift = segment rate / population rate.
    """
    buyers = txn.select(HH, "PRODUCT_ID").distinct()
    seg_buyers = (buyers.join(segments.select(HH, SEG), HH)
                  .groupBy(SEG, "PRODUCT_ID").agg(F.count(F.lit(1)).alias("segment_buyers")))
    pop_buyers = buyers.groupBy("PRODUCT_ID").agg(F.count(F.lit(1)).alias("population_buyers"))
    sizes = F.broadcast(segment_sizes_with_base(segments))
    out = seg_buyers.join(pop_buyers, "PRODUCT_ID").join(sizes, SEG)
    seg_rate = F.col("segment_buyers") / F.col("segment_size")
    pop_rate = F.col("population_buyers") / F.col("population_size")
    return out.select(
        F.col(SEG).cast("int").alias(SEG), F.col("PRODUCT_ID").alias("product_id"),
        F.col("segment_buyers").cast("long").alias("segment_buyers"),
        F.col("segment_size").cast("long").alias("segment_size"),
        F.col("population_buyers").cast("long").alias("population_buyers"),
        seg_rate.alias("segment_purchase_rate"), pop_rate.alias("population_purchase_rate"),
        F.when(F.col("population_buyers") > 0, seg_rate / pop_rate).otherwise(F.lit(0.0)).alias("lift"),
        ((F.col("segment_buyers") >= min_buyers) & (pop_rate >= min_rate)).alias("passes"),
    )


def product_recommendations(txn: DataFrame, product: DataFrame, segments: DataFrame,
                            names: DataFrame | None = None,
                            top_n: int = TOP_PRODUCTS,
                            min_buyers: int = MIN_SEGMENT_BUYERS,
                            min_rate: float = MIN_POPULATION_RATE) -> DataFrame:
    """The ``top_n`` products per segment by lift among pairs passing support.

    Order: higher lift, then more segment buyers, then smaller product id.
    Ranking happens before product attributes are attached, so duplicate
    product rows can never take a rank.  ``names`` (segment_id, name) is
    optional; missing names read 'Segment <id>'.
    """
    lift = product_lift(txn, segments, min_buyers, min_rate).where("passes")
    order = Window.partitionBy(SEG).orderBy(F.col("lift").desc(), F.col("segment_buyers").desc(),
                                            F.col("product_id"))
    ranked = lift.withColumn("product_rank", F.row_number().over(order)).where(
        F.col("product_rank") <= top_n)
    attrs = distinct_products(product).withColumnRenamed("PRODUCT_ID", "product_id")
    out = ranked.join(attrs, "product_id", "left")
    out = _with_names(out, names)
    return out.select(
        SEG, "segment_name", F.col("product_rank").cast("int").alias("product_rank"),
        "product_id", F.col("product_department").alias("department"), "brand", "commodity_desc",
        "lift", "segment_purchase_rate", "population_purchase_rate", "segment_buyers",
        "segment_size")


def household_product_targets(txn: DataFrame, product: DataFrame, segments: DataFrame,
                              top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Per household, the ``top_n`` products its segment over-buys most that it never bought.

    Every segment has one list of its passing products, best first.  A household's
    own purchases cut that list into gaps; the first ``top_n`` places inside the
    gaps are its targets.  So work follows what households bought, not households
    times products.  Within a segment, lift orders as segment buyers / all buyers
    does, a quotient of two counts, so rounding never decides a tie.
    """
    order = Window.partitionBy(SEG).orderBy((F.col("segment_buyers") / F.col("population_buyers")).desc(),
                                            F.col("segment_buyers").desc(), "product_id")
    ranked = checkpointed(product_lift(txn, segments).where("passes")
                          .select(SEG, "product_id", "lift", F.row_number().over(order).alias("place")))
    members = segments.select(HH, SEG)
    bought = (txn.select(HH, F.col("PRODUCT_ID").alias("product_id")).distinct().join(members, HH)
              .join(ranked, [SEG, "product_id"]).select(HH, SEG, "place"))
    ends = members.join(ranked.groupBy(SEG).agg((F.max("place") + 1).alias("place")), SEG).select(HH, SEG, "place")
    by_place = Window.partitionBy(HH).orderBy("place")
    gaps = (bought.unionByName(ends)
            .withColumn("start", F.lag("place", 1, 0).over(by_place))
            .withColumn("earlier", F.col("start") - F.row_number().over(by_place) + 1)
            .withColumn("stop", F.least(F.col("place") - 1, F.col("start") + F.lit(top_n) - F.col("earlier")))
            .where(F.col("stop") > F.col("start")))
    targets = gaps.select(HH, SEG, (F.col("earlier") - F.col("start")).alias("shift"),
                          F.explode(F.sequence(F.col("start") + 1, F.col("stop"))).alias("place"))
    attrs = distinct_products(product).withColumnRenamed("PRODUCT_ID", "product_id")
    return (targets.join(ranked, [SEG, "place"]).join(attrs, "product_id", "left")
            .select(HH, SEG, (F.col("place") + F.col("shift")).cast("int").alias("target_rank"), "product_id",
                    F.col("product_department").alias("department"), "commodity_desc", "lift"))


def _with_names(df: DataFrame, names: DataFrame | None) -> DataFrame:
    if names is None:
        return df.withColumn("segment_name", segment_name(F.col(SEG)))
    named = df.join(F.broadcast(names.select(SEG, F.col("name").alias("_name"))), SEG, "left")
    return named.withColumn("segment_name", F.coalesce(F.col("_name"), segment_name(F.col(SEG)))).drop("_name")


def _rounded_ratio(name: str) -> F.Column:
    """A ratio to 4 decimals; the first step mends halves that binary fractions miss."""
    return F.round(F.round(name, 12), 4).alias(name)


def recommendation_report(recs: DataFrame) -> DataFrame:
    """Nested report: one row per segment with its ranked products, rates and
    lift rounded to 4 decimals."""
    item = F.struct(
        F.col("product_rank").alias("rank"), F.col("product_id"), F.col("department"),
        F.col("brand"), F.col("commodity_desc"), _rounded_ratio("lift"),
        _rounded_ratio("segment_purchase_rate"), _rounded_ratio("population_purchase_rate"),
        F.col("segment_buyers"), F.col("segment_size"))
    return (recs.groupBy(SEG, "segment_name")
            .agg(F.array_sort(F.collect_list(item)).alias("recommendations"))
            .orderBy(SEG))


def campaign_days(campaign_desc: DataFrame) -> DataFrame:
    """One row per campaign and day of its window (both ends inclusive)."""
    days = F.when(F.col("START_DAY") <= F.col("END_DAY"),
                  F.sequence(F.col("START_DAY"), F.col("END_DAY"))).otherwise(F.array().cast("array<int>"))
    return campaign_desc.select(F.col("CAMPAIGN").alias("campaign"), F.explode(days).alias("DAY"))


def campaign_ids(campaign_desc: DataFrame) -> list[int]:
    """The campaign ids of the campaign dimension (a short list)."""
    return sorted(r[0] for r in campaign_desc.select("CAMPAIGN").distinct().collect())


def campaign_window_spend(txn: DataFrame, campaign_table: DataFrame,
                          campaign_desc: DataFrame) -> DataFrame:
    """Every household x campaign: received flag and spend inside the window.

    The interval join is done as an equi-join on the day: transactions are
    first reduced to one row per (household, DAY), and each campaign window is
    expanded to its days (at most campaigns x days rows).  Overlapping windows each count the same purchase.
    """
    daily = txn.groupBy(HH, "DAY").agg(F.sum("SALES_VALUE").alias("day_spend"))
    spend = (daily.join(campaign_days(campaign_desc), "DAY")
             .groupBy(HH, "campaign").agg(F.sum("day_spend").alias("spend")))
    ids = campaign_ids(campaign_desc)
    panel = households(txn).withColumn(
        "campaign", F.explode(F.array(*[F.lit(i) for i in ids]) if ids else F.array().cast("array<int>")))
    exposed = (campaign_table.select(HH, F.col("CAMPAIGN").alias("campaign")).distinct()
               .withColumn("exposed", F.lit(1)))
    out = panel.join(exposed, [HH, "campaign"], "left").join(spend, [HH, "campaign"], "left")
    return out.select(
        HH, F.col("campaign").cast("int").alias("campaign"),
        F.coalesce(F.col("exposed"), F.lit(0)).cast("int").alias("exposed"),
        F.coalesce(F.col("spend"), F.lit(0.0)).cast("double").alias("campaign_spend"))


def _group_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    treated = F.col("exposed") == 1
    control = F.col("exposed") == 0
    spend = F.col("campaign_spend")
    return df.groupBy(*keys).agg(
        F.count(F.when(treated, 1)).alias("treated_n"),
        F.count(F.when(control, 1)).alias("control_n"),
        F.avg(F.when(treated, spend)).alias("treated_mean"),
        F.avg(F.when(control, spend)).alias("control_mean"),
        F.var_samp(F.when(treated, spend)).alias("treated_var"),
        F.var_samp(F.when(control, spend)).alias("control_var"),
    )


def pooled_stats(stats: DataFrame, keys: list[str], sides: tuple[str, ...] = ("treated", "control")) -> DataFrame:
    """Counts, means and sample variances of the union of groups, from those of each group.

    Squares within the groups and those between their means add up to the squares of the union.
    """
    group, out = Window.partitionBy(*keys), []
    for side in sides:
        n, mean, variance = F.col(f"{side}_n"), F.col(f"{side}_mean"), F.col(f"{side}_var")
        whole = F.sum(n * mean).over(group) / F.sum(n).over(group)
        squares = F.coalesce((n - 1) * variance, F.lit(0.0)) + n * (mean - whole) * (mean - whole)
        stats = stats.withColumn(f"{side}_whole", whole).withColumn(f"{side}_squares", squares)
        total = F.sum(n)
        out += [total.alias(f"{side}_n"), F.first(f"{side}_whole").alias(f"{side}_mean"),
                F.when(total > 1, F.sum(f"{side}_squares") / (total - 1)).alias(f"{side}_var")]
    return stats.groupBy(*keys).agg(*out)


def _interval_columns() -> list[F.Column]:
    d = F.col("treated_mean") - F.col("control_mean")
    small = (F.col("treated_n") < 2) | (F.col("control_n") < 2)
    h = F.when(small, F.lit(0.0)).otherwise(
        F.lit(Z_95) * F.sqrt(F.col("treated_var") / F.col("treated_n")
                             + F.col("control_var") / F.col("control_n")))
    cm = F.col("control_mean")
    ok = cm > 0
    lo_pct = F.lit(100.0) * (d - h) / cm
    hi_pct = F.lit(100.0) * (d + h) / cm
    return [
        d.alias("incremental_spend"), (d - h).alias("ci_lower"), (d + h).alias("ci_upper"),
        F.when(ok, F.lit(100.0) * d / cm).otherwise(F.lit(0.0)).alias("pct"),
        F.when(ok, F.least(lo_pct, hi_pct)).otherwise(F.lit(0.0)).alias("pct_ci_lower"),
        F.when(ok, F.greatest(lo_pct, hi_pct)).otherwise(F.lit(0.0)).alias("pct_ci_upper"),
    ]


UPLIFT_COLUMNS = ["segment_id", "scope", "campaign", "treated_n", "control_n", "treated_mean",
                  "control_mean", "incremental_spend", "ci_lower", "ci_upper", "pct",
                  "pct_ci_lower", "pct_ci_upper"]


def campaign_uplift(window_spend: DataFrame, segments: DataFrame) -> DataFrame:
    """Difference in mean in-window spend, received vs not received, with 95 %
    intervals: per segment and campaign, and pooled per segment.

    A (segment, campaign) is kept when both groups are non-empty; the pooled
    row of a segment covers the household-campaign pairs of its kept
    campaigns (counts are pairs, not households).  The interval is
    d +/- 1.96 sqrt(s_t^2/n_t + s_c^2/n_c) with sample variances, and
    collapses to d when a group has fewer than two pairs.
    """
    panel = window_spend.join(segments.select(HH, SEG), HH)
    per_campaign = _group_stats(panel, [SEG, "campaign"]).where(
        (F.col("treated_n") > 0) & (F.col("control_n") > 0))
    both = F.explode(F.array("campaign", F.lit(None).cast("int")))
    rows = pooled_stats(per_campaign.withColumn("campaign", both), [SEG, "campaign"]).withColumn(
        "scope", F.when(F.col("campaign").isNull(), "pooled").otherwise("campaign"))
    return rows.select(
        F.col(SEG).cast("int").alias(SEG), "scope", F.col("campaign").cast("int").alias("campaign"),
        F.col("treated_n").cast("long").alias("treated_n"),
        F.col("control_n").cast("long").alias("control_n"),
        "treated_mean", "control_mean", *_interval_columns())


def uplift_report(uplift: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Nested uplift report: pooled measures per segment with its campaigns,
    money and percent rounded to 2 decimals."""
    measures = ["treated_mean", "control_mean", "incremental_spend", "ci_lower", "ci_upper",
                "pct", "pct_ci_lower", "pct_ci_upper"]
    rounded = [F.round(m, 2).alias(m) for m in measures]
    campaigns = (uplift.where(F.col("scope") == "campaign")
                 .groupBy(SEG).agg(F.array_sort(F.collect_list(F.struct(
                     "campaign", "treated_n", "control_n", *rounded))).alias("campaigns")))
    pooled = uplift.where(F.col("scope") == "pooled").select(SEG, "treated_n", "control_n", *rounded)
    out = _with_names(pooled.join(campaigns, SEG, "left"), names)
    return out.select(SEG, "segment_name", "treated_n", "control_n", *measures, "campaigns").orderBy(SEG)


def campaign_reach_summary(campaign_table: DataFrame, campaign_desc: DataFrame,
                           coupon_redempt: DataFrame) -> DataFrame:
    """Per campaign: recipients, redemptions, redeemers, in-window redemptions,
    recipients who redeemed and their rate."""
    windows = F.broadcast(campaign_desc.select(F.col("CAMPAIGN").alias("campaign"), "START_DAY", "END_DAY"))
    recipients_pairs = campaign_table.select(HH, F.col("CAMPAIGN").alias("campaign")).distinct()
    recipients = recipients_pairs.groupBy("campaign").agg(F.count(F.lit(1)).alias("recipients"))
    red = coupon_redempt.select(HH, F.col("CAMPAIGN").alias("campaign"), "DAY").join(windows, "campaign")
    redemptions = red.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.count_distinct(HH).alias("redeemers"),
        F.count(F.when(F.col("DAY").between(F.col("START_DAY"), F.col("END_DAY")), 1)).alias("in_window"))
    both = (recipients_pairs.join(red.select(HH, "campaign").distinct(), [HH, "campaign"])
            .groupBy("campaign").agg(F.count(F.lit(1)).alias("redeeming_recipients")))
    out = (windows.select("campaign").join(recipients, "campaign", "left")
           .join(redemptions, "campaign", "left").join(both, "campaign", "left")
           .fillna(0, ["recipients", "redemptions", "redeemers", "in_window", "redeeming_recipients"]))
    return out.select(
        F.col("campaign").cast("int").alias("campaign"),
        *[F.col(c).cast("long").alias(c) for c in
          ["recipients", "redemptions", "redeemers", "in_window", "redeeming_recipients"]],
        F.when(F.col("recipients") > 0, F.col("redeeming_recipients") / F.col("recipients"))
        .alias("redeem_rate"))
