"""Markdown segment cards: feature bullets, product lines, uplift lines, cards.

Numbers are rendered with column expressions; a 'plain' number is rounded
half away from zero and shown in shortest decimal form without exponent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.text import fixed_number, plain_number
from basketry.operators.profiles import CARD_FEATURES, segment_means, segment_sizes

SEG = "segment_id"
CARD_PRODUCTS = 5
NO_RECOMMENDATIONS = "- No recommendations met the support threshold."
NO_UPLIFT = "- No uplift data available for this segment."


def card_feature_bullets(features: DataFrame, segments: DataFrame,
                         names: list[str] | None = None) -> DataFrame:
    """Per segment, '- **<feature>**: <mean>' lines for the key card features
    present in ``features`` (card order), means to 4 decimals."""
    present = [f for f in (names or CARD_FEATURES) if f in features.columns]
    means = segment_means(features, segments, present)
    line = F.format_string("- **%s**: %s", F.col("feature"), fixed_number(F.col("segment_mean"), 4))
    return (means.groupBy(SEG).agg(F.array_sort(F.collect_list(F.struct("pos", line.alias("l")))).alias("ls"))
            .select(F.col(SEG).cast("int").alias(SEG),
                    F.array_join(F.transform("ls", lambda x: x["l"]), "\n").alias("bullets")))


def card_recommendation_lines(recs: DataFrame, sizes: DataFrame, n: int = CARD_PRODUCTS) -> DataFrame:
    """Per segment, the numbered list of its first ``n`` recommended products,
    or the fallback line when none passed the support filter."""
    line = F.format_string(
        "%d. Product **%s** (%s) — lift **%s**, segment purchase rate **%s**, population rate **%s**, "
        "buyers **%s** / segment size **%s**",
        F.col("product_rank"), F.col("product_id").cast("string"),
        F.coalesce(F.col("department"), F.lit("N/A")), plain_number(F.col("lift"), 4),
        plain_number(F.col("segment_purchase_rate"), 4), plain_number(F.col("population_purchase_rate"), 4),
        F.col("segment_buyers").cast("string"), F.col("segment_size").cast("string"))
    lines = (recs.where(F.col("product_rank") <= n)
             .groupBy(SEG).agg(F.array_sort(F.collect_list(F.struct("product_rank", line.alias("l")))).alias("ls")))
    out = sizes.select(SEG).join(lines, SEG, "left")
    text = F.when(F.col("ls").isNull() | (F.size("ls") == 0), F.lit(NO_RECOMMENDATIONS)).otherwise(
        F.array_join(F.transform("ls", lambda x: x["l"]), "\n"))
    return out.select(F.col(SEG).cast("int").alias(SEG), text.alias("lines"))


def card_uplift_lines(uplift: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per segment, the bullets of its pooled uplift, or the fallback line."""
    pooled = uplift.where(F.col("scope") == "pooled")
    text = F.concat_ws(
        "\n",
        F.format_string("- **Incremental spend**: %s%% [%s%%, %s%%]", plain_number(F.col("pct"), 2),
                        plain_number(F.col("pct_ci_lower"), 2), plain_number(F.col("pct_ci_upper"), 2)),
        F.format_string("- **Treated mean spend**: %s", plain_number(F.col("treated_mean"), 2)),
        F.format_string("- **Control mean spend**: %s", plain_number(F.col("control_mean"), 2)),
        F.format_string("- **Treated households**: %s", F.col("treated_n").cast("string")),
        F.format_string("- **Control households**: %s", F.col("control_n").cast("string")))
    lines = pooled.select(SEG, text.alias("u"))
    out = sizes.select(SEG).join(lines, SEG, "left")
    return out.select(F.col(SEG).cast("int").alias(SEG),
                      F.coalesce(F.col("u"), F.lit(NO_UPLIFT)).alias("lines"))


def segment_cards(sizes: DataFrame, narratives: DataFrame, bullets: DataFrame,
                  rec_lines: DataFrame, uplift_lines: DataFrame) -> DataFrame:
    """One Markdown card per segment with households: definition, top
    features, top products and promo performance.  The base is the real
    household count."""
    base = sizes.select(SEG, "size").withColumn("base", F.sum("size").over(Window.partitionBy()))
    df = (base.join(narratives.select(SEG, "segment_name", "narrative"), SEG, "left")
          .join(bullets, SEG, "left")
          .join(rec_lines.withColumnRenamed("lines", "rec"), SEG, "left")
          .join(uplift_lines.withColumnRenamed("lines", "upl"), SEG, "left"))
    name = F.coalesce(F.col("segment_name"), F.concat(F.lit("Segment "), F.col(SEG).cast("string")))
    pct = fixed_number(F.lit(100.0) * F.col("size") / F.col("base"), 1)
    content = F.concat(
        F.lit("# Segment "), F.col(SEG).cast("string"), F.lit(": "), name,
        F.lit("\n\n## Definition\n- **Segment ID**: "), F.col(SEG).cast("string"),
        F.lit("\n- **Segment name**: "), name,
        F.lit("\n- **Households**: "), F.col("size").cast("string"), F.lit(" ("), pct,
        F.lit("% of "), F.col("base").cast("string"), F.lit(" household base)"),
        F.lit("\n- **Summary**: "), F.coalesce(F.col("narrative"), F.lit("")),
        F.lit("\n\n## Top Features\n"), F.coalesce(F.col("bullets"), F.lit("")),
        F.lit("\n\n## Top Recommended Products\n"), F.coalesce(F.col("rec"), F.lit(NO_RECOMMENDATIONS)),
        F.lit("\n\n## Promo Performance\n"), F.coalesce(F.col("upl"), F.lit(NO_UPLIFT)), F.lit("\n"))
    return df.select(F.col(SEG).cast("int").alias(SEG), name.alias("segment_name"), content.alias("content"))


def cards_of(features: DataFrame, segments: DataFrame, narratives: DataFrame, recommendations: DataFrame,
             uplift: DataFrame) -> DataFrame:
    """The segment cards from tables that are there already: household features and segments, one
    name and narrative per segment, its recommendations and its uplift."""
    sizes = segment_sizes(segments)
    return segment_cards(sizes, narratives, card_feature_bullets(features, segments),
                         card_recommendation_lines(recommendations, sizes), card_uplift_lines(uplift, sizes))
