"""What displays and mailers sold, against what the same stores usually sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.household import display_hit, mailer_hit

CELL = ["PRODUCT_ID", "STORE_ID", "WEEK_NO"]


def promotion_placement_effect(txn: DataFrame, causal: DataFrame) -> DataFrame:
    """Sales per product in store-weeks with a display, a mailer or both, and what was to be expected.

    A store is expected to sell what it sold on average in its weeks without a placement of the
    product, weeks without a sale included.  A store that always had one is left out for the product.
    Both tables shrink to one row per product, store and week before they meet.
    """
    store_weeks = txn.select("STORE_ID", "WEEK_NO").distinct()
    placed = (causal.groupBy(*CELL).agg(F.max(display_hit(F.col("DISPLAY"))).alias("display"),
                                        F.max(mailer_hit(F.col("MAILER"))).alias("mailer"))
              .where("display + mailer > 0").join(store_weeks, ["STORE_ID", "WEEK_NO"], "left_semi")
              .withColumn("placement", F.when(F.col("display") + F.col("mailer") == 2, "both")
                          .when(F.col("display") == 1, "display").otherwise("mailer")))
    sold = txn.groupBy(*CELL).agg(F.sum("SALES_VALUE").alias("sales"))
    by_store = sold.join(placed, CELL, "full").groupBy("PRODUCT_ID", "STORE_ID", "placement").agg(
        F.count("*").alias("store_weeks"), F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"))
    usual, store = F.col("placement").isNull(), Window.partitionBy("PRODUCT_ID", "STORE_ID")
    weeks = store_weeks.groupBy("STORE_ID").agg(F.count("*").alias("weeks"))
    usual_sales = F.coalesce(F.sum(F.when(usual, F.col("sales"))).over(store), F.lit(0.0))
    rated = (by_store.withColumn("usual_sales", usual_sales)
             .withColumn("placed_weeks", F.sum(F.when(~usual, F.col("store_weeks"))).over(store))
             .where(~usual).join(weeks, "STORE_ID").where("weeks > placed_weeks"))
    expected = F.sum(F.col("store_weeks") * F.col("usual_sales") / (F.col("weeks") - F.col("placed_weeks")))
    return rated.groupBy(F.col("PRODUCT_ID").alias("product_id"), "placement").agg(
        F.sum("store_weeks").alias("store_weeks"), F.sum("sales").alias("sales"),
        expected.alias("expected_sales")).select(
        "*", F.when(F.col("expected_sales") >= 1e-6, F.col("sales") / F.col("expected_sales")).alias("sales_ratio"))
