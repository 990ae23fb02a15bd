"""Department spend, the top departments and per-household department shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.text import department_column
from basketry.operators.household import HH, households
from basketry.session import checkpointed

TOP_DEPARTMENTS = 8


def household_department_spend(enriched: DataFrame) -> DataFrame:
    """Spend and lines per household and department (as stored, or UNKNOWN)."""
    return enriched.groupBy(HH, "department").agg(
        F.sum("SALES_VALUE").alias("dept_spend"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def top_departments(enriched: DataFrame, n: int = TOP_DEPARTMENTS) -> DataFrame:
    """The ``n`` departments with the largest total spend, ranked 1..n.

    Ties go to the department first in binary order.  The department totals
    are tiny (one row per department), so the final ordering is a top-n on
    already aggregated rows.
    """
    return _top(enriched.groupBy("department").agg(F.sum("SALES_VALUE").alias("global_spend")), n)


def _top(totals: DataFrame, n: int) -> DataFrame:
    order = F.col("global_spend").desc_nulls_last(), F.col("department")
    return totals.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("dept_rank"),
        "department", F.col("global_spend").cast("double").alias("global_spend"))


def department_column_names(product: DataFrame) -> DataFrame:
    """Every department label with its feature-column name.

    NULL departments show as ``UNKNOWN`` (always present).  ``is_first`` marks
    the label first in binary order among labels that share a column name;
    that label's share fills the column.
    """
    labels = (product.select(F.coalesce(F.col("DEPARTMENT"), F.lit("UNKNOWN")).alias("department"))
              .union(product.sparkSession.range(1).select(F.lit("UNKNOWN").alias("department")))
              .distinct())
    named = labels.select("department", department_column(F.col("department")).alias("column_name"))
    first = F.min("department").over(Window.partitionBy("column_name"))
    return named.select("department", "column_name", (F.col("department") == first).alias("is_first"))


def department_share(enriched: DataFrame) -> DataFrame:
    """Each household's spend share in the top departments, one row per household
    and department column; 0 where the household has no such spend.

    share = household spend in the department / household spend over all
    departments (NULL when that total is 0).  Departments whose names map to
    one column: the first in binary order with a non-NULL share wins.  The top
    list holds at most eight rows and is broadcast.  The transactions are read once:
    their spend per household and department is written and all else follows from it.
    """
    dept = checkpointed(household_department_spend(enriched))
    top = _top(dept.groupBy("department").agg(F.sum("dept_spend").alias("global_spend")), TOP_DEPARTMENTS)
    top_cols = F.broadcast(top.select("department",
                                      department_column(F.col("department")).alias("column_name")))
    totals = dept.groupBy(HH).agg(F.sum("dept_spend").alias("hh_total"))
    shares = (dept.join(top_cols, "department")
              .join(totals, HH)
              .select(HH, "department", "column_name",
                      F.when(F.col("hh_total") != 0, F.col("dept_spend") / F.col("hh_total")).alias("share")))
    picked = (shares.groupBy(HH, "column_name")
              .agg(F.min(F.when(F.col("share").isNotNull(),
                                F.struct("department", "share"))).alias("first"))
              .select(HH, "column_name", F.col("first.share").alias("share")))
    names = sorted({r["column_name"] for r in top_cols.select("column_name").distinct().collect()})
    grid = households(dept).withColumn(
        "column_name", F.explode(F.array(*[F.lit(n) for n in names]) if names
                                 else F.array().cast("array<string>")))
    return (grid.join(picked, [HH, "column_name"], "left")
            .select(HH, "column_name",
                    F.coalesce(F.col("share"), F.lit(0.0)).alias("dept_pct")))


def segment_department_mix(enriched: DataFrame, segments: DataFrame) -> DataFrame:
    """Each segment's spend share by department against the population's share.

    share_index > 1 means the segment over-buys the department.  Shares and
    the index are NULL when their denominator is 0.
    """
    seg_dept = (household_department_spend(enriched).join(segments.select(HH, "segment_id"), HH)
                .groupBy("segment_id", "department")
                .agg(F.sum("dept_spend").alias("segment_spend")))
    seg_total = Window.partitionBy("segment_id")
    dept_total = seg_dept.groupBy("department").agg(F.sum("segment_spend").alias("dept_spend"))
    all_spend = Window.partitionBy()
    pop = dept_total.select("department", (F.col("dept_spend") / F.nullif(
        F.sum("dept_spend").over(all_spend), F.lit(0.0))).alias("population_share"))
    out = (seg_dept.withColumn("segment_share", F.col("segment_spend") / F.nullif(
        F.sum("segment_spend").over(seg_total), F.lit(0.0)))
        .join(F.broadcast(pop), "department"))
    return out.select(
        F.col("segment_id").cast("int").alias("segment_id"), "department",
        F.col("segment_spend").cast("double").alias("segment_spend"),
        "segment_share", "population_share",
        (F.col("segment_share") / F.nullif(F.col("population_share"), F.lit(0.0))).alias("share_index"))
