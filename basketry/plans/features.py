"""The household feature table and its named subsets.

One row per household of the transaction table: the six basic measures,
recency/frequency/monetary, price and promotion sensitivity, display and
mailer exposure, spend shares of the top departments (one column each) and
one-hot demographic flags.  Every part is an aggregate keyed by household, so
the final joins are between tables that are already one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import demographics as demo
from basketry.operators import departments as dep
from basketry.operators import household as hh
from basketry.session import checkpointed
from basketry.sources.tables import read_table

HH = hh.HH

BEHAVIOUR_COLUMNS = ["recency", "frequency", "monetary", "price_sensitivity",
                     "coupon_redemption_count", "campaign_count", "promo_responsiveness",
                     "display_exposure_rate", "mailer_exposure_rate"]


def behaviour_table(txn: DataFrame, campaign_table: DataFrame, coupon_redempt: DataFrame,
                    causal: DataFrame) -> DataFrame:
    """Basic measures plus RFM, price sensitivity, campaign response and exposure.

    The transactions are read twice: once for each household's own measures and
    once to match lines with promotions.
    """
    own = checkpointed(hh.household_measures(txn))
    latest = own.agg(F.max("last_week")).first()[0]
    spend = F.coalesce(F.col("total_spend"), F.lit(0.0)).cast("double")
    tenure = F.col("last_week") - F.col("first_week") + 1
    measures = own.select(
        HH, F.col("total_spend").cast("double").alias("total_spend"), "n_baskets", "n_trips",
        (F.col("n_lines") / F.col("n_baskets")).alias("avg_basket_size"), "n_unique_products",
        tenure.cast("int").alias("tenure_weeks"), (F.lit(latest) - F.col("last_week")).cast("int").alias("recency"),
        hh.ratio_or_zero(F.col("n_trips"), tenure).alias("frequency"),
        hh.ratio_or_zero(spend, F.col("n_trips")).alias("monetary"),
        hh.ratio_or_zero(F.abs("total_discount"), spend).alias("price_sensitivity"))
    response = hh.campaign_coupon_response(own, campaign_table, coupon_redempt)
    promo = hh.promo_exposure(txn, causal, own).select(HH, "display_exposure_rate", "mailer_exposure_rate")
    return measures.join(response, HH).join(promo, HH).select(HH, *hh.ETL_MEASURES, *BEHAVIOUR_COLUMNS)


def department_columns(enriched: DataFrame) -> DataFrame:
    """The department shares as one column per top department, 0 where absent."""
    long = dep.department_share(enriched)
    names = sorted(r[0] for r in long.select("column_name").distinct().collect())
    if not names:
        return enriched.select(HH).distinct()
    return (long.groupBy(HH).pivot("column_name", names).agg(F.first("dept_pct"))
            .fillna(0.0, names))


def household_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full household feature table (one row per household)."""
    txn = read_table(spark, data_dir, "transaction_data")
    product = read_table(spark, data_dir, "product")
    enriched = hh.enrich_transactions(txn, product)
    behaviour = checkpointed(behaviour_table(txn, read_table(spark, data_dir, "campaign_table"),
                                             read_table(spark, data_dir, "coupon_redempt"),
                                             read_table(spark, data_dir, "causal_data")))
    depts = department_columns(enriched)
    demos = demo.demographic_wide(behaviour.select(HH), read_table(spark, data_dir, "hh_demographic"))
    out = behaviour.join(depts, HH, "left").join(demos, HH, "left")
    numeric = [c for c in out.columns if c != HH]
    return out.fillna(0, numeric)


def behaviour_features(spark: SparkSession, data_dir: str, txn: DataFrame | None = None) -> DataFrame:
    """Basic measures with the behavioural features (no departments or demographics)."""
    txn = txn if txn is not None else read_table(spark, data_dir, "transaction_data")
    return behaviour_table(txn, read_table(spark, data_dir, "campaign_table"),
                           read_table(spark, data_dir, "coupon_redempt"),
                           read_table(spark, data_dir, "causal_data"))


def card_features(spark: SparkSession, data_dir: str, txn: DataFrame | None = None) -> DataFrame:
    """The behavioural features plus the department share columns (for cards)."""
    txn = txn if txn is not None else read_table(spark, data_dir, "transaction_data")
    enriched = hh.enrich_transactions(txn, read_table(spark, data_dir, "product"))
    return behaviour_features(spark, data_dir, txn).join(department_columns(enriched), HH, "left")
