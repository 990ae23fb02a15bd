"""Household-level aggregates of the transaction lines.

All operators count every transaction row as it stands: exact repeats count
again, returns and zero values stay, and lines whose product is unknown count
too.  Aggregations are written so that Spark combines partial results before
the shuffle (sums, counts, min/max), which keeps a household that owns a large
share of all rows (a shared loyalty card) from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import strip_ws

HH = "household_key"

# The six basic household measures, in report order.
ETL_MEASURES = ["total_spend", "n_baskets", "n_trips", "avg_basket_size",
                "n_unique_products", "tenure_weeks"]


def households(txn: DataFrame) -> DataFrame:
    """The household population: every distinct household_key of the transactions."""
    return txn.select(HH).distinct()


def distinct_products(product: DataFrame) -> DataFrame:
    """One row per PRODUCT_ID: where it repeats, the row smallest by
    (DEPARTMENT, BRAND, COMMODITY_DESC), NULLs last, in binary text order."""
    key = F.struct(
        F.col("DEPARTMENT").isNull().alias("dn"), F.col("DEPARTMENT").alias("d"),
        F.col("BRAND").isNull().alias("bn"), F.col("BRAND").alias("b"),
        F.col("COMMODITY_DESC").isNull().alias("cn"), F.col("COMMODITY_DESC").alias("c"),
    )
    return (product.groupBy("PRODUCT_ID").agg(F.min(key).alias("k"))
            .select("PRODUCT_ID", F.col("k.d").alias("product_department"),
                    F.col("k.b").alias("brand"), F.col("k.c").alias("commodity_desc")))


def enrich_transactions(txn: DataFrame, product: DataFrame) -> DataFrame:
    """Every transaction line with department, brand and commodity attached.

    Lines without a product row (or with a NULL department) get department
    ``UNKNOWN`` and NULL brand and commodity; no line is dropped or doubled,
    because the product side is reduced to one row per PRODUCT_ID first.  The
    product side is a dimension; Spark broadcasts it when its size allows and
    falls back to a shuffle join otherwise.
    """
    prods = distinct_products(product)
    joined = txn.join(prods, "PRODUCT_ID", "left")
    return joined.select(
        *[F.col(c) for c in txn.columns],
        F.coalesce(F.col("product_department"), F.lit("UNKNOWN")).alias("department"),
        F.col("brand"), F.col("commodity_desc"),
    )


def basket_stats(txn: DataFrame) -> DataFrame:
    """Lines, spend, distinct products, first day and week per (household, basket)."""
    return txn.groupBy(HH, "BASKET_ID").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("SALES_VALUE").alias("basket_spend"),
        F.count_distinct("PRODUCT_ID").alias("n_products"),
        F.min("DAY").alias("basket_day"),
        F.min("WEEK_NO").alias("basket_week"),
    )


def household_etl(txn: DataFrame) -> DataFrame:
    """One row per household: spend, baskets, trip days, distinct products,
    tenure in weeks and the mean number of lines per basket."""
    per_basket = (txn.groupBy(HH, "BASKET_ID").agg(F.count(F.lit(1)).alias("lines"))
                  .groupBy(HH).agg(F.count(F.lit(1)).alias("n_baskets"),
                                   F.avg("lines").alias("avg_basket_size")))
    base = txn.groupBy(HH).agg(
        F.sum("SALES_VALUE").alias("total_spend"),
        F.count_distinct("DAY").alias("n_trips"),
        F.count_distinct("PRODUCT_ID").alias("n_unique_products"),
        (F.max("WEEK_NO") - F.min("WEEK_NO") + 1).cast("int").alias("tenure_weeks"),
    )
    return base.join(per_basket, HH).select(
        HH, F.col("total_spend").cast("double").alias("total_spend"),
        F.col("n_baskets").cast("long").alias("n_baskets"),
        F.col("n_trips").cast("long").alias("n_trips"),
        F.col("avg_basket_size").cast("double").alias("avg_basket_size"),
        F.col("n_unique_products").cast("long").alias("n_unique_products"),
        "tenure_weeks",
    )


#: What a household's distinct counts count.
KEYS = {"n_baskets": "BASKET_ID", "n_trips": "DAY", "n_unique_products": "PRODUCT_ID"}


def household_sums(txn: DataFrame) -> DataFrame:
    """What can be added up or compared across windows of a household's lines."""
    return txn.groupBy(HH).agg(F.sum("SALES_VALUE").alias("total_spend"), F.count("*").alias("n_lines"),
                               F.min("WEEK_NO").alias("first_week"), F.max("WEEK_NO").alias("last_week"))


def household_keys(txn: DataFrame) -> DataFrame:
    """Every basket, day and product of a household once: (household_key, kind, value)."""
    keys = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).cast("long").alias("value"))
                     for kind, c in enumerate(KEYS.values())])
    return txn.select(HH, F.inline(keys)).where("value is not null").distinct()


def key_counts(keys: DataFrame) -> DataFrame:
    """How many baskets, days and products each household has among ``keys``."""
    return keys.groupBy(HH).agg(*[F.count_if(F.col("kind") == kind).alias(name) for kind, name in enumerate(KEYS)])


def merged_states(states: DataFrame) -> DataFrame:
    """One state per household of sums and key counts from several that share no key."""
    return states.groupBy(HH).agg(*[F.sum(c).alias(c) for c in ("total_spend", "n_lines", *KEYS)],
                                  F.min("first_week").alias("first_week"), F.max("last_week").alias("last_week"))


def newest(rows: DataFrame, version: str) -> DataFrame:
    """The row of each household that was written last."""
    return rows.groupBy(HH).agg(F.max_by(F.struct(*[c for c in rows.columns if c != HH]), version).alias("row")).select(
        HH, "row.*")


def state_measures(states: DataFrame) -> DataFrame:
    """The basic household measures from merged states."""
    return states.select(
        HH, "total_spend", "n_baskets", "n_trips",
        ratio_or_zero(F.col("n_lines"), F.col("n_baskets")).alias("avg_basket_size"),
        "n_unique_products", (F.col("last_week") - F.col("first_week") + 1).cast("int").alias("tenure_weeks"))


def household_measures(txn: DataFrame) -> DataFrame:
    """All that the feature table needs of each household's own lines, in one aggregation."""
    return txn.groupBy(HH).agg(
        F.sum("SALES_VALUE").alias("total_spend"), F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.struct("BASKET_ID")).alias("n_baskets"), F.count_distinct("DAY").alias("n_trips"),
        F.count_distinct("PRODUCT_ID").alias("n_unique_products"),
        F.min("WEEK_NO").alias("first_week"), F.max("WEEK_NO").alias("last_week"),
        F.coalesce(F.sum(F.col("RETAIL_DISC") + F.col("COUPON_DISC")), F.lit(0.0)).alias("total_discount"))


def ratio_or_zero(num, den) -> F.Column:
    """num / den in double precision when den > 0, else 0."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def household_rfm(txn: DataFrame, max_week: int | None = None) -> DataFrame:
    """Recency, frequency and monetary value per household.

    recency = latest week of the whole table minus the household's last week;
    frequency = trip days per week of tenure; monetary = spend per trip day.
    The latest week is one scalar, read once from the table unless given.
    """
    if max_week is None:
        max_week = txn.agg(F.max("WEEK_NO")).first()[0]
    per_hh = txn.groupBy(HH).agg(
        F.max("WEEK_NO").alias("last_trip_week"),
        F.min("WEEK_NO").alias("first_week"),
        F.count_distinct("DAY").alias("n_trips"),
        F.sum("SALES_VALUE").alias("total_spend"),
    )
    tenure = F.col("last_trip_week") - F.col("first_week") + 1
    return per_hh.select(
        HH, F.col("last_trip_week").cast("int").alias("last_trip_week"),
        (F.lit(max_week) - F.col("last_trip_week")).cast("int").alias("recency"),
        ratio_or_zero(F.col("n_trips"), tenure).alias("frequency"),
        ratio_or_zero(F.coalesce(F.col("total_spend"), F.lit(0.0)), F.col("n_trips")).alias("monetary"),
    )


def price_sensitivity(txn: DataFrame) -> DataFrame:
    """Share of sales given up in retailer and coupon discounts per household.

    A row with a NULL discount adds nothing to the discount total; wrong-signed
    discounts are summed as stored.
    """
    per_hh = txn.groupBy(HH).agg(
        F.coalesce(F.sum(F.col("RETAIL_DISC") + F.col("COUPON_DISC")), F.lit(0.0)).alias("total_discount"),
        F.sum("SALES_VALUE").alias("total_sales"),
    )
    return per_hh.select(
        HH, F.col("total_discount").cast("double").alias("total_discount"),
        F.col("total_sales").cast("double").alias("total_sales"),
        F.when(F.col("total_sales") > 0, F.abs(F.col("total_discount")) / F.col("total_sales"))
        .otherwise(F.lit(0.0)).alias("price_sensitivity"),
    )


def campaign_coupon_response(txn: DataFrame, campaign_table: DataFrame,
                             coupon_redempt: DataFrame) -> DataFrame:
    """Campaign rows received, coupons redeemed and their ratio per household.

    Both counts take every row (repeats included).  The ratio may exceed 1 and
    is 0 for a household that received no campaign.
    """
    campaigns = campaign_table.groupBy(HH).agg(F.count(F.lit(1)).alias("campaign_count"))
    coupons = coupon_redempt.groupBy(HH).agg(F.count(F.lit(1)).alias("coupon_redemption_count"))
    out = (households(txn).join(campaigns, HH, "left").join(coupons, HH, "left")
           .fillna(0, ["campaign_count", "coupon_redemption_count"]))
    return out.select(
        HH, F.col("campaign_count").cast("long").alias("campaign_count"),
        F.col("coupon_redemption_count").cast("long").alias("coupon_redemption_count"),
        ratio_or_zero(F.col("coupon_redemption_count"), F.col("campaign_count")).alias("promo_responsiveness"),
    )


def display_hit(col: F.Column) -> F.Column:
    """1 when a display code, stripped of outer spaces, reads as a non-zero number."""
    value = strip_ws(col).try_cast("double")
    return F.when(value.isNotNull() & (value != 0), F.lit(1)).otherwise(F.lit(0))


def mailer_hit(col: F.Column) -> F.Column:
    """1 when a mailer code is present and, stripped, neither '0' nor blank."""
    s = strip_ws(col)
    return F.when(col.isNotNull() & ~s.isin("0", ""), F.lit(1)).otherwise(F.lit(0))


def promo_exposure(txn: DataFrame, causal: DataFrame, population: DataFrame | None = None) -> DataFrame:
    """Share of a household's promotion-matched lines with a display or mailer.

    Each transaction row is matched with every promotion row of the same
    (PRODUCT_ID, STORE_ID, WEEK_NO) and each pair counts.  Instead of emitting
    the pairs, both sides are first reduced to one row per key (line counts on
    one side; record and hit counts on the other), so a popular product cannot
    blow the join up: pairs = lines x records, hits = lines x hit records.
    ``population`` holds the households to report, by default those of ``txn``.
    """
    keys = ["PRODUCT_ID", "STORE_ID", "WEEK_NO"]
    promo = causal.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(display_hit(F.col("DISPLAY"))).alias("display_records"),
        F.sum(mailer_hit(F.col("MAILER"))).alias("mailer_records"),
    )
    lines = txn.groupBy(HH, *keys).agg(F.count(F.lit(1)).alias("lines"))
    matched = (lines.join(promo, keys)
               .groupBy(HH).agg(
                   F.sum(F.col("lines") * F.col("records")).alias("n_matched"),
                   F.sum(F.col("lines") * F.col("display_records")).alias("display_hits"),
                   F.sum(F.col("lines") * F.col("mailer_records")).alias("mailer_hits")))
    out = households(txn if population is None else population).join(matched, HH, "left")
    n = F.coalesce(F.col("n_matched"), F.lit(0))
    return out.select(
        HH, n.cast("long").alias("n_matched"),
        ratio_or_zero(F.col("display_hits"), n).alias("display_exposure_rate"),
        ratio_or_zero(F.col("mailer_hits"), n).alias("mailer_exposure_rate"),
    )


def late_transaction_audit(txn: DataFrame, day_one: str = "2024-01-01",
                           late_after_days: float = 3.0) -> DataFrame:
    """Per week, how many rows arrived late and how late.

    A row's delay is ``ingested_at`` minus the start (UTC midnight) of its DAY,
    in fractional days; it is late beyond ``late_after_days``.
    """
    day = F.lit(86_400_000_000)
    day_start = (F.unix_date(F.to_date(F.lit(day_one))) + F.col("DAY") - 1) * day
    delay = (F.unix_micros(F.col("ingested_at")) - day_start) / day
    return (txn.select("WEEK_NO", delay.alias("delay"))
            .groupBy("WEEK_NO").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count(F.when(F.col("delay") > late_after_days, 1)).alias("n_late"),
                F.max("delay").alias("max_delay_days"))
            .select("WEEK_NO", "n_rows", "n_late",
                    (F.col("n_late") / F.col("n_rows")).alias("late_share"),
                    "max_delay_days"))


def approx_product_buyers(txn: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Distinct buying households per product, estimated by HyperLogLog++.

    With a relative standard deviation of 2 % the estimate stays within 5 %
    (+1) for practically every product; it is clamped to [1, rows of the
    product], which always holds for the exact value too.
    """
    return (txn.groupBy("PRODUCT_ID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(HH, rsd).alias("est"))
        .select(F.col("PRODUCT_ID").alias("product_id"), "n_rows",
                F.least(F.greatest(F.col("est"), F.lit(1)), F.col("n_rows")).cast("long")
                .alias("buyers_estimate")))


def approx_weekly_active_households(txn: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows, and estimated distinct households and baskets, per week."""
    return (txn.groupBy("WEEK_NO").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(HH, rsd).alias("households_estimate"),
        F.approx_count_distinct("BASKET_ID", rsd).alias("baskets_estimate"))
        .select("WEEK_NO", "n_rows",
                F.least(F.col("households_estimate"), F.col("n_rows")).cast("long").alias("households_estimate"),
                F.least(F.col("baskets_estimate"), F.col("n_rows")).cast("long").alias("baskets_estimate")))


def feature_summary_stats(features: DataFrame, names: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max of each named feature column.

    One aggregation pass computes all statistics of all features; the result
    is unpivoted to one row per feature, in the given order.
    """
    aggs = []
    for i, name in enumerate(names):
        c = F.col(name).cast("double")
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"mean{i}"),
                 F.stddev_samp(c).alias(f"sd{i}"), F.min(c).alias(f"min{i}"),
                 F.max(c).alias(f"max{i}")]
    wide = features.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(name).alias("feature"),
                              F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"),
                              F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("stddev"),
                              F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
                     for i, name in enumerate(names)])
    return (wide.select(F.inline(rows))
            .select("feature", F.col("n").cast("long").alias("n"), "mean", "stddev", "min", "max"))
