"""Segment profiles: sizes, feature means against the population, levels,
rule-based names, narratives and report tables.

``features`` is a household table ``(household_key, <feature columns>)`` and
``segments`` a table ``(household_key, segment_id)``; the feature list fixes
the order in which features are reported.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.text import fixed_number, grouped_int
from basketry.operators.household import HH

SEG = "segment_id"
MIN_SEGMENT_SIZE = 30
LEVEL_THRESHOLD = 0.5

# Ten key features shown on a segment card, in card order.
CARD_FEATURES = ["monetary", "frequency", "recency", "price_sensitivity", "promo_responsiveness",
                 "display_exposure_rate", "mailer_exposure_rate", "avg_basket_size",
                 "total_spend", "dept_grocery_pct"]

# Eight behavioural features drawn on the radar chart, in chart order.
RADAR_FEATURES = ["monetary", "frequency", "recency", "price_sensitivity", "promo_responsiveness",
                  "avg_basket_size", "display_exposure_rate", "mailer_exposure_rate"]


def segment_sizes(segments: DataFrame, min_size: int = MIN_SEGMENT_SIZE) -> DataFrame:
    """Households per segment, share of the base, and a small-segment flag."""
    sizes = segments.groupBy(SEG).agg(F.count(F.lit(1)).alias("size"))
    total = F.sum("size").over(Window.partitionBy())
    return sizes.select(F.col(SEG).cast("int").alias(SEG), F.col("size").cast("long").alias("size"),
                        (F.col("size") / total).alias("share"),
                        (F.col("size") < F.lit(min_size)).alias("low_confidence"))


def segment_means(features: DataFrame, segments: DataFrame, names: list[str]) -> DataFrame:
    """Mean of each feature per segment: ``segment_id``, ``pos``, ``feature``, ``segment_mean``.

    Columns are averaged first; only the means become rows.
    """
    means = features.select(HH, *names).join(segments.select(HH, SEG), HH).groupBy(SEG).agg(
        *[F.avg(F.col(n).cast("double")).alias(n) for n in names])
    return means.select(SEG, F.inline(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(n).alias("feature"), F.col(n).alias("segment_mean"))
        for i, n in enumerate(names)])))


def population_measures(features: DataFrame, names: list[str]) -> DataFrame:
    """Mean, sample deviation and count of each feature over all households, one row per feature."""
    def measured(x: Column) -> Column:
        return F.struct(F.avg(x).alias("population_mean"), F.stddev_samp(x).alias("sd"), F.count(x).alias("n"))

    found = features.agg(*[measured(F.col(n).cast("double")).alias(n) for n in names])
    rows = F.array(*[F.struct(F.lit(i).alias("pos"), F.col(n).alias("m")) for i, n in enumerate(names)])
    return found.select(F.inline(rows)).select("pos", "m.*")


def segment_feature_profile(features: DataFrame, segments: DataFrame, names: list[str],
                            threshold: float = LEVEL_THRESHOLD) -> DataFrame:
    """Per segment and feature: segment mean, population mean, their
    difference, the population's sample deviation (0 -> 1) and a level.

    level is 'high' when delta / spread >= threshold, 'low' when
    <= -threshold, otherwise (or with a single household) 'typical'.
    """
    spread = (F.when(F.col("n") < 2, F.lit(None).cast("double"))
              .when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")))
    means = segment_means(features, segments, names)
    out = means.join(F.broadcast(population_measures(features, names)), "pos").select(
        F.col(SEG).cast("int").alias(SEG), "pos", "feature", "segment_mean", "population_mean",
        (F.col("segment_mean") - F.col("population_mean")).alias("delta"), spread.alias("spread"))
    z = F.col("delta") / F.col("spread")
    level = (F.when(F.col("spread").isNull(), F.lit("typical"))
             .when(z >= threshold, F.lit("high")).when(z <= -threshold, F.lit("low"))
             .otherwise(F.lit("typical")))
    return out.withColumn("level", level)


#: Segment names with the feature levels that each asks for; the first that fits counts.
SEGMENT_NAMES = [
    ("Drifting away", {"recency": "high", "frequency": "low"}),
    ("Coupon-minded big spenders", {"monetary": "high", "promo_responsiveness": "high"}),
    ("Full-trolley spenders", {"monetary": "high", "avg_basket_size": "high"}),
    ("Daily top-up shoppers", {"frequency": "high", "avg_basket_size": "low"}),
    ("Occasional big shops", {"frequency": "low", "avg_basket_size": "high"}),
    ("Tight budgets", {"monetary": "low", "price_sensitivity": "high"}),
    ("Full-price buyers", {"price_sensitivity": "low", "promo_responsiveness": "low"}),
    ("Small but steady", {"monetary": "low", "recency": "low"}),
    ("Coupon collectors", {"promo_responsiveness": "high"}),
    ("High spenders", {"monetary": "high"}),
]
MAINSTREAM = "Mainstream households"
NAMING_FEATURES = sorted({feature for _, levels in SEGMENT_NAMES for feature in levels})


def segment_naming(profile: DataFrame) -> DataFrame:
    """Name each segment by the first entry of ``SEGMENT_NAMES`` that its feature levels fit.

    A feature that the profile doesn't have fits nothing.  Returns the name and the levels it rests on.
    """
    level = F.when(F.col("feature").isin(NAMING_FEATURES), F.struct("feature", "level"))
    named = profile.groupBy(SEG).agg(F.map_from_entries(F.collect_list(level)).alias("levels"))
    fitting = [F.when(reduce(and_, [F.col("levels")[f] == v for f, v in levels.items()]), name)
               for name, levels in SEGMENT_NAMES]
    return named.select(SEG, F.coalesce(*fitting, F.lit(MAINSTREAM)).alias("name"), "levels")


def segment_narrative(profile: DataFrame, sizes: DataFrame, names: DataFrame | None = None,
                      n_traits: int = 3) -> DataFrame:
    """One sentence per segment: size, share of base, and its three most
    distinctive traits (largest |delta|, ties in feature order)."""
    rank = Window.partitionBy(SEG).orderBy(F.abs(F.col("delta")).desc(), F.col("pos"))
    trait = F.format_string("%s is %s average (%s vs %s)", F.col("feature"),
                            F.when(F.col("delta") < 0, F.lit("below")).otherwise(F.lit("above")),
                            fixed_number(F.col("segment_mean"), 3),
                            fixed_number(F.col("population_mean"), 3))
    traits = (profile.withColumn("r", F.row_number().over(rank)).where(F.col("r") <= n_traits)
              .groupBy(SEG).agg(F.array_sort(F.collect_list(F.struct("r", trait.alias("t"))))
                                .alias("ts"))
              .select(SEG, F.array_join(F.transform("ts", lambda x: x["t"]), "; ").alias("traits")))
    base = sizes.select(SEG, "size").withColumn("base", F.sum("size").over(Window.partitionBy()))
    if names is None:
        base = base.withColumn("segment_name", F.concat(F.lit("Segment "), F.col(SEG).cast("string")))
    else:
        base = (base.join(F.broadcast(names.select(SEG, F.col("name").alias("segment_name"))), SEG, "left")
                .withColumn("segment_name", F.coalesce("segment_name", F.concat(
                    F.lit("Segment "), F.col(SEG).cast("string")))))
    out = base.join(traits, SEG, "left")
    narrative = F.format_string("%s includes %s households (%s%% of base). Key traits: %s.",
                                F.col("segment_name"), grouped_int(F.col("size")),
                                fixed_number(F.lit(100.0) * F.col("size") / F.col("base"), 1),
                                F.coalesce(F.col("traits"), F.lit("")))
    return out.select(F.col(SEG).cast("int").alias(SEG), "segment_name", narrative.alias("narrative"))


def profile_records(profile: DataFrame, sizes: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """One record per segment for reports: ``id``, ``name``, ``size``, ``share``, ``low_confidence``,
    ``feature_means`` (by feature name) and ``narrative``."""
    means = profile.groupBy(SEG).agg(F.map_from_entries(F.array_sort(F.collect_list(
        F.struct("feature", "segment_mean")))).alias("feature_means"))
    return (sizes.join(means, SEG, "left").join(segment_narrative(profile, sizes, names), SEG, "left")
            .select(F.col(SEG).cast("int").alias("id"), F.col("segment_name").alias("name"), "size", "share",
                    "low_confidence", "feature_means", "narrative"))


def profile_wide_table(profile: DataFrame, segment_ids: list[int], digits: int = 4) -> DataFrame:
    """Feature-by-segment table of segment means plus the population mean,
    rounded for reports, one row per feature sorted by feature name."""
    wide = (profile.groupBy("feature")
            .pivot(SEG, segment_ids)
            .agg(F.first("segment_mean")))
    pop = profile.groupBy("feature").agg(F.first("population_mean").alias("population"))
    out = wide.join(pop, "feature")
    return out.select("feature", *[F.round(F.col(str(s)), digits).alias(f"seg_{s}") for s in segment_ids],
                      F.round("population", digits).alias("population")).orderBy("feature")


def markdown_table(wide: DataFrame) -> DataFrame:
    """A report table as one Markdown string (header, rule and one line per row)."""
    cols = wide.columns
    header = "| " + " | ".join(cols) + " |\n|" + "|".join(["---"] * len(cols)) + "|"
    line = F.concat(F.lit("| "), F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                                       for c in cols]), F.lit(" |"))
    lines = wide.select(F.col(cols[0]).alias("k"), line.alias("line"))
    return lines.agg(F.concat(F.lit(header + "\n"), F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("k", "line"))), lambda x: x["line"]), "\n"))
        .alias("markdown"))


def radar_values(features: DataFrame, segments: DataFrame,
                 names: list[str] = RADAR_FEATURES) -> DataFrame:
    """Per segment and feature, segment and population means scaled by
    greatest(segment, population, 1e-9) for a radar chart."""
    m = F.greatest("segment_mean", "population_mean", F.lit(1e-9))
    population = F.broadcast(population_measures(features, names))
    return segment_means(features, segments, names).join(population, "pos").select(
        F.col(SEG).cast("int").alias(SEG), "feature", (F.col("segment_mean") / m).alias("seg_scaled"),
        (F.col("population_mean") / m).alias("pop_scaled"))


def scatter_feed(coords: DataFrame, segments: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Household PCA coordinates with a '<id>: <name>' label ('Unknown' when unnamed)."""
    df = coords.join(segments.select(HH, SEG), HH)
    if names is not None:
        df = df.join(F.broadcast(names.select(SEG, "name")), SEG, "left")
    else:
        df = df.withColumn("name", F.lit(None).cast("string"))
    return df.select(HH, F.col(SEG).cast("int").alias(SEG), "pca_1", "pca_2",
                     F.concat(F.col(SEG).cast("string"), F.lit(": "),
                              F.coalesce(F.col("name"), F.lit("Unknown"))).alias("label"))


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def spend_quantiles(household_spend: DataFrame, segments: DataFrame, value: str = "total_spend",
                    qs: list[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of a household measure per segment and overall.

    ``percentile_approx`` keeps a bounded summary per group, so a segment of
    any size is summarised without sorting it; its rank error is at most
    n / accuracy.
    """
    df = household_spend.join(segments.select(HH, SEG), HH)
    arr = F.array(*[F.lit(q) for q in qs])
    per_seg = df.groupBy(SEG).agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx(value, arr, accuracy).alias("v"))
    overall = df.agg(F.count(F.lit(1)).alias("n"),
                     F.percentile_approx(value, arr, accuracy).alias("v")).withColumn(
        SEG, F.lit(None).cast("int"))
    both = per_seg.select(F.col(SEG).cast("int").alias(SEG), "n", "v").unionByName(
        overall.select(SEG, "n", "v"))
    pairs = F.arrays_zip(arr.alias("q"), F.col("v").alias("value"))
    return both.select(SEG, "n", F.inline(pairs)).select(
        SEG, F.col("q").cast("double").alias("q"), F.col("n").cast("long").alias("n"),
        F.col("value").cast("double").alias("value"))


def adjusted_rand_index(labels: DataFrame, a: str, b: str, by: list[str] = ()) -> DataFrame:
    """Adjusted Rand index of two labellings of the same rows, in one row or one for each group of ``by``.

    Only the contingency counts per label pair and the two marginals are
    needed.  A zero denominator (e.g. one cluster on both sides) gives 1.
    """
    def pairs(n: Column) -> Column:
        return n.cast("double") * (n.cast("double") - 1) / 2

    counts = labels.groupBy(*by, a, b).agg(F.count("*").alias("n"))
    # every count three times: as it is, and towards the marginal of either label
    none = F.lit(None)
    sides = F.array(*[
        F.struct(F.lit(side).alias("side"), first.cast("string").alias("x"), second.cast("string").alias("y"))
        for side, first, second in (("both", F.col(a), F.col(b)), ("a", F.col(a), none), ("b", none, F.col(b)))])
    sums = counts.select(*by, "n", F.inline(sides)).groupBy(*by, "side", "x", "y").agg(F.sum("n").alias("n"))
    found = sums.groupBy(*by).agg(
        *[F.sum(F.when(F.col("side") == side, pairs(F.col("n")))).alias(side) for side in ("both", "a", "b")],
        F.coalesce(F.sum(F.when(F.col("side") == "both", F.col("n"))), F.lit(0)).alias("n_households"))
    all_pairs = pairs(F.col("n_households"))
    expected = F.when(all_pairs > 0, F.col("a") * F.col("b") / all_pairs).otherwise(0.0)
    most = (F.col("a") + F.col("b")) / 2 - expected
    ari = F.when(F.coalesce(most, F.lit(0.0)) == 0, 1.0).otherwise((F.col("both") - expected) / most)
    return found.select(*by, "n_households", ari.alias("ari"))
