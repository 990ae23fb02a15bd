"""One-page Markdown briefs for campaign managers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.text import strip_ws

BRIEF_PRODUCTS = 5


def money(amount: Column) -> Column:
    """Two decimals, halves away from zero, without grouping and without a minus before zero."""
    text = F.round(amount, 2).cast("decimal(38,2)").cast("string")
    return F.when(text == "-0.00", "0.00").otherwise(text)


def coupon_product_sales(txn: DataFrame, coupon: DataFrame, campaign_desc: DataFrame) -> DataFrame:
    """What every coupon product of a campaign sold within the campaign's days."""
    offered = coupon.select("CAMPAIGN", "PRODUCT_ID").distinct().join(
        campaign_desc.select("CAMPAIGN", "START_DAY", "END_DAY"), "CAMPAIGN")
    daily = txn.groupBy("PRODUCT_ID", "DAY").agg(F.sum("SALES_VALUE").alias("sales"))
    inside = F.when(F.col("DAY").between(F.col("START_DAY"), F.col("END_DAY")), F.col("sales"))
    return offered.join(daily, "PRODUCT_ID", "left").groupBy("CAMPAIGN", "PRODUCT_ID").agg(
        F.round(F.coalesce(F.sum(inside), F.lit(0.0)), 2).alias("sales"))


def _lines(rows: DataFrame, order: str, line: Column, name: str) -> DataFrame:
    listed = rows.groupBy("CAMPAIGN").agg(F.array_sort(F.collect_list(F.struct(order, line.alias("line")))).alias("l"))
    return listed.select("CAMPAIGN", F.array_join(F.transform("l", lambda x: x["line"]), "\n").alias(name))


def campaign_briefs(campaign_desc: DataFrame, reach: DataFrame, uplift: DataFrame,
                    product_sales: DataFrame) -> DataFrame:
    """(file_name, content) per campaign: its days, reach, extra spend per segment and best coupon products.

    ``reach``, ``uplift`` and ``product_sales`` are the results of ``campaign_reach_summary``,
    ``campaign_uplift`` and :func:`coupon_product_sales`.
    """
    segments = _lines(
        uplift.where("scope = 'campaign'").withColumnRenamed("campaign", "CAMPAIGN"), "segment_id",
        F.format_string("- Segment %d: %s [%s, %s]", "segment_id", money(F.col("incremental_spend")),
                        money(F.col("ci_lower")), money(F.col("ci_upper"))), "segments")
    best = Window.partitionBy("CAMPAIGN").orderBy(F.desc("sales"), "PRODUCT_ID")
    ranked = product_sales.withColumn("place", F.row_number().over(best)).where(F.col("place") <= BRIEF_PRODUCTS)
    product = F.format_string("%d. Product %d: %s", "place", "PRODUCT_ID", money(F.col("sales")))
    products = _lines(ranked, "place", product, "products")
    rows = (campaign_desc.join(reach.withColumnRenamed("campaign", "CAMPAIGN"), "CAMPAIGN")
            .join(segments, "CAMPAIGN", "left").join(products, "CAMPAIGN", "left"))
    content = F.format_string(
        "# Campaign %d: %s\n\n- **Days**: %d to %d\n- **Recipients**: %d\n- **Redemptions**: %d (%d in time)\n\n"
        "## Incremental Spend\n%s\n\n## Coupon Products\n%s\n",
        "CAMPAIGN", strip_ws(F.col("DESCRIPTION")), "START_DAY", "END_DAY", "recipients", "redemptions", "in_window",
        F.coalesce("segments", F.lit("None")), F.coalesce("products", F.lit("None")))
    return rows.select(F.format_string("campaign_%d.md", "CAMPAIGN").alias("file_name"), content.alias("content"))
