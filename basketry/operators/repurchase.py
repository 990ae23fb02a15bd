"""When households are due to buy their regular products again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.household import HH

REGULAR_DAYS = 4


def household_repurchase_due(txn: DataFrame, min_days: int = REGULAR_DAYS) -> DataFrame:
    """Usual gap and next due day of every product that a household bought on ``min_days`` days or more.

    Returns and zero quantities are no purchases, and a day counts once.  The usual gap is the median of
    the days between purchases.  A pair's days are held together: there are no more than days in
    the calendar, whatever the household buys.
    """
    end = txn.agg(F.max("DAY")).first()[0]
    days = txn.where("QUANTITY > 0").groupBy(HH, F.col("PRODUCT_ID").alias("product_id")).agg(
        F.array_sort(F.collect_set("DAY")).alias("days")).where(F.size("days") >= min_days)
    count = F.size("days")
    gaps = F.array_sort(F.zip_with(F.slice("days", 2, count - 1), F.slice("days", 1, count - 1), lambda b, a: b - a))
    middle = (F.element_at("gaps", F.expr("size(gaps) div 2 + 1").cast("int"))
              + F.element_at("gaps", F.expr("(size(gaps) + 1) div 2").cast("int"))) / 2
    found = days.withColumn("gaps", gaps).select(
        HH, "product_id", count.cast("long").alias("purchase_days"), middle.alias("usual_gap"),
        F.element_at("days", -1).alias("last_day"))
    due = F.col("last_day") + F.col("usual_gap")
    return found.select("*", due.alias("due_day"), (F.lit(end) - due).alias("days_overdue"))
