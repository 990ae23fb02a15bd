"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.household import HH
from basketry.session import checkpointed

MIN_PAIR_BASKETS = 10
TOP_PARTNERS = 10
BLOCK_PRODUCTS = 500
TASK_LINES = 500_000


def basket_product_affinity(txn: DataFrame, min_baskets: int = MIN_PAIR_BASKETS,
                            top_n: int = TOP_PARTNERS) -> DataFrame:
    """The ``top_n`` partners of each product by lift, among pairs in ``min_baskets`` or more baskets.

    A product in fewer baskets than that has no such pair, so it leaves before
    baskets are joined with themselves.  Each pair is counted once, smaller id
    first, and mirrored afterwards.  For one product, lift orders as pair baskets /
    partner baskets does; that quotient of two counts is equal exactly when the
    lifts are, so rounding never decides a tie.
    """
    basket = [HH, "BASKET_ID"]
    lines = txn.select(*basket, "PRODUCT_ID").distinct()
    n_baskets = lines.select(*basket).distinct().count()
    counts = checkpointed(lines.groupBy("PRODUCT_ID").agg(F.count(F.lit(1)).alias("baskets"))
                          .where(F.col("baskets") >= min_baskets))
    frequent = lines.join(counts.select("PRODUCT_ID"), "PRODUCT_ID")
    # a large basket is cut into blocks of products, and every two blocks meet in a task of their own
    blocks = F.ceil(F.count("*").over(Window.partitionBy(*basket)) / BLOCK_PRODUCTS)
    dealt = frequent.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("PRODUCT_ID"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = dealt.select(*basket, F.col("PRODUCT_ID").alias("a"), F.col("own").alias("i"), other.alias("j"))
    right = dealt.select(*basket, F.col("PRODUCT_ID").alias("b"), other.alias("i"), F.col("own").alias("j"))
    # pairs take far more room than the lines they come from, so a task's share of lines is fixed
    tasks = -(-(counts.agg(F.sum("baskets")).first()[0] or 0) // TASK_LINES) or 1
    met = [*basket, "i", "j"]
    pairs = (left.repartition(tasks, *met).join(right.repartition(tasks, *met), met).where(F.col("a") < F.col("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("pair_baskets"))
             .where(F.col("pair_baskets") >= min_baskets))
    sides = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("partner_id")),
                    F.struct(F.col("b").alias("product_id"), F.col("a").alias("partner_id")))
    both = (pairs.select("pair_baskets", F.inline(sides))
            .join(counts.toDF("product_id", "product_baskets"), "product_id")
            .join(counts.toDF("partner_id", "partner_baskets"), "partner_id"))
    order = Window.partitionBy("product_id").orderBy(
        (F.col("pair_baskets") / F.col("partner_baskets")).desc(), F.col("pair_baskets").desc(), "partner_id")
    ranked = both.withColumn("partner_rank", F.row_number().over(order)).where(F.col("partner_rank") <= top_n)
    expected = F.col("product_baskets").cast("double") * F.col("partner_baskets")
    return ranked.select(
        "product_id", "partner_rank", "partner_id", "product_baskets", "partner_baskets", "pair_baskets",
        (F.col("pair_baskets") / F.col("product_baskets")).alias("confidence"),
        (F.col("pair_baskets").cast("double") * F.lit(n_baskets) / expected).alias("lift"))
