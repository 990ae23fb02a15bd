"""What coupons sold: redemptions, and spend on their products before and during the campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.household import HH

OFFER = ["COUPON_UPC", "CAMPAIGN"]


def _spend_by_period(lines: DataFrame, who: str) -> DataFrame:
    """Spend and number of lines per coupon, before and from the campaign's first day on."""
    during = F.col("DAY") >= F.col("START_DAY")
    return lines.groupBy(*OFFER).agg(*[
        F.coalesce(F.sum(F.when(period, F.col(value))), F.lit(0)).alias(f"{who}_{name}_{value}")
        for name, period in (("before", ~during), ("during", during)) for value in ("spend", "lines")])


def coupon_campaign_sales(coupon: DataFrame, coupon_redempt: DataFrame, campaign_desc: DataFrame,
                          txn: DataFrame) -> DataFrame:
    """Per coupon and campaign: products, redemptions, and spend of redeemers and of all others.

    'During' is the campaign's window, 'before' as many days ahead of it.  Lines
    shrink to one row per household, product and day first.  Only redeemers' rows
    are matched with coupons by household; the others' spend is what everyone
    spent, from one row per product and day, less the redeemers' part.
    """
    days = F.col("END_DAY") - F.col("START_DAY") + 1
    windows = campaign_desc.select("CAMPAIGN", "START_DAY", "END_DAY", (F.col("START_DAY") - days).alias("FIRST_DAY"))
    in_reach = F.col("DAY").between(F.col("FIRST_DAY"), F.col("END_DAY"))
    products = coupon.select(*OFFER, "PRODUCT_ID").distinct().join(windows, "CAMPAIGN")

    daily = txn.groupBy(HH, "PRODUCT_ID", "DAY").agg(F.sum("SALES_VALUE").alias("spend"),
                                                     F.count(F.lit(1)).alias("lines"))
    everyone = daily.groupBy("PRODUCT_ID", "DAY").agg(F.sum("spend").alias("spend"), F.sum("lines").alias("lines"))
    total = _spend_by_period(everyone.join(products, "PRODUCT_ID").where(in_reach), "all")
    redeemers = coupon_redempt.select(HH, *OFFER).distinct()
    wanted = redeemers.join(products, OFFER)
    own = _spend_by_period(daily.join(wanted, [HH, "PRODUCT_ID"]).where(in_reach), "redeemer")

    redeemed = coupon_redempt.groupBy(*OFFER).agg(F.count(F.lit(1)).alias("redemptions"),
                                                  F.count_distinct(HH).alias("redeemers"))
    out = (products.groupBy(*OFFER).agg(F.count("PRODUCT_ID").alias("n_products"))
           .join(redeemed, OFFER, "left").join(total, OFFER, "left").join(own, OFFER, "left").fillna(0))

    def others(period: str) -> F.Column:
        some = F.col(f"all_{period}_lines") > F.col(f"redeemer_{period}_lines")
        rest = F.col(f"all_{period}_spend") - F.col(f"redeemer_{period}_spend")
        return F.when(some, rest).otherwise(F.lit(0.0)).alias(f"other_{period}")

    return out.select(
        F.col("COUPON_UPC").alias("coupon_upc"), F.col("CAMPAIGN").alias("campaign"), "n_products", "redemptions",
        "redeemers", F.col("redeemer_before_spend").alias("redeemer_before"),
        F.col("redeemer_during_spend").alias("redeemer_during"), others("before"), others("during"))
