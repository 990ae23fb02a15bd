"""Product partners against counts of all pairs, with baskets cut into blocks."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import permutations

import pytest

from basketry.operators import baskets


@pytest.mark.parametrize("block", [500, 3])
def test_partners_match_counts_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(baskets, "BLOCK_PRODUCTS", block)
    rng = random.Random(7)
    bought = {(b % 5, b): set(rng.choices(range(15), k=rng.randrange(1, 12))) for b in range(60)}
    lines = [(*basket, p) for basket, products in bought.items() for p in products for _ in range(rng.randrange(1, 3))]
    single = Counter(p for products in bought.values() for p in products)
    pairs = Counter(pair for products in bought.values() for pair in permutations(products, 2))
    expected = []
    for product in single:
        partners = sorted((-Fraction(n, single[b]), -n, b) for (a, b), n in pairs.items() if a == product and n >= 4)
        expected += [(product, rank + 1, b, -n) for rank, (_, n, b) in enumerate(partners[:3])]
    table = spark.createDataFrame(lines, "household_key long, BASKET_ID long, PRODUCT_ID long")
    found = baskets.basket_product_affinity(table, min_baskets=4, top_n=3).collect()
    assert sorted((r["product_id"], r["partner_rank"], r["partner_id"], r["pair_baskets"]) for r in found) == sorted(expected)
    for r in found:
        assert r["lift"] == pytest.approx(r["pair_baskets"] * 60 / (single[r["product_id"]] * single[r["partner_id"]]))


def test_tasks_that_pair_products_get_a_fixed_share_of_lines(spark, monkeypatch):
    monkeypatch.setattr(baskets, "TASK_LINES", 20)
    lines = [(b % 5, b, p) for b in range(60) for p in range(b % 7, 12)]
    table = spark.createDataFrame(lines, "household_key long, BASKET_ID long, PRODUCT_ID long")
    plan = baskets.basket_product_affinity(table, min_baskets=4)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(f", {-(-len(lines) // 20)}\n") == 2, plan
