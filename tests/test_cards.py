"""Card texts, plots and evaluation scores on hand-worked rows.  All texts are made up for the test."""

from __future__ import annotations

from basketry.operators import answers as ans
from basketry.operators import cards
from basketry.operators import profiles as pr

CARD = """# Segment 3: Café fans

## Definition
- **Segment ID**: 3
- **Segment name**: Café fans
- **Households**: 2 (66.7% of 3 household base)
- **Summary**: They like coffee.

## Top Features
- **monetary**: 2.5000
- **recency**: 1.0000

## Top Recommended Products
1. Product **77** (N/A) — lift **2.5**, segment purchase rate **0.5**, population rate **0.2**, buyers **12** / segment size **24**
2. Product **5** (DELI) — lift **1.2346**, segment purchase rate **0.0001**, population rate **0.3**, buyers **11** / segment size **24**

## Promo Performance
- **Incremental spend**: 12.35% [-1.0%, 25.5%]
- **Treated mean spend**: 10.0
- **Control mean spend**: 8.9
- **Treated households**: 4
- **Control households**: 6
"""


def test_card_is_rendered_from_stored_tables(spark):
    features = spark.createDataFrame([(1, 1.0, 2.0, 9.0), (2, 1.0, 3.0, 9.0), (3, 5.0, 0.0, 9.0)],
                                     "household_key long, recency double, monetary double, other double")
    segments = spark.createDataFrame([(1, 3), (2, 3), (3, 4)], "household_key long, segment_id int")
    told = spark.createDataFrame([(3, "Café fans", "They like coffee.")],
                                 "segment_id int, segment_name string, narrative string")
    products = spark.createDataFrame(
        [(3, rank, *rest) for rank, *rest in [(2, 5, "DELI", 1.23456, 0.0001, 0.3, 11, 24), (1, 77, None, 2.5, 0.5, 0.2, 12, 24),
                                              (6, 8, "DELI", 1.0, 0.1, 0.1, 10, 24)]],
        "segment_id int, product_rank int, product_id long, department string, lift double, segment_purchase_rate double, "
        "population_purchase_rate double, segment_buyers long, segment_size long")
    uplift = spark.createDataFrame(
        [(3, "pooled", 4, 6, 10.0, 8.9, 12.345, -1.0, 25.5), (3, "campaign", 1, 1, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "segment_id int, scope string, treated_n long, control_n long, treated_mean double, control_mean double, "
        "pct double, pct_ci_lower double, pct_ci_upper double")
    found = {r["segment_id"]: r for r in cards.cards_of(features, segments, told, products, uplift).collect()}
    assert found[3]["content"] == CARD
    assert found[4]["segment_name"] == "Segment 4"
    assert cards.NO_RECOMMENDATIONS in found[4]["content"] and cards.NO_UPLIFT in found[4]["content"]


def test_scatter_labels_and_spend_quantiles(spark):
    points = spark.createDataFrame([(k, k / 2, -1.0) for k in range(10)], "household_key long, pca_1 double, pca_2 double")
    segments = points.selectExpr("household_key", "cast(household_key % 2 as int) segment_id")
    names = spark.createDataFrame([(1, "Odd ones")], "segment_id int, name string")
    assert {r["label"] for r in pr.scatter_feed(points, segments, names).collect()} == {"0: Unknown", "1: Odd ones"}
    spend = points.selectExpr("household_key", "household_key * 10.0D total_spend")
    found = {(r["segment_id"], r["q"]): (r["n"], r["value"]) for r in pr.spend_quantiles(spend, segments).collect()}
    assert found[None, 0.5] == (10, 40.0) and found[1, 0.5] == (5, 50.0) and found[0, 0.9] == (5, 80.0)


def test_evaluation_runs(spark):
    cases = spark.createDataFrame([(1, [2], ["99"]), (2, [], [])],
                                  "case_id int, expected_segment_ids array<int>, forbidden_numbers array<string>")
    runs = spark.createDataFrame(
        [(7, 1, [2, 3], "It is 5", "5 of them"), (7, 2, [], "No number", ""), (7, 2, [], "No number", ""),
         (8, 1, [3], "It is 99", "99 of them"), (8, 2, [1], "It is 4", "none")],
        "run_id long, case_id int, retrieved_segment_ids array<int>, answer string, context string")
    scored = ans.eval_case_scoring(cases, runs)
    found = {(r["run_id"], r["case_id"]): tuple(r)[2:] for r in scored.collect()}
    assert found == {(7, 1): (True, [], True, True), (7, 2): (True, [], True, True),
                     (8, 1): (False, ["99"], True, False), (8, 2): (True, [], False, False)}
    rates = {r["run_id"]: tuple(r)[1:] for r in ans.eval_pass_rate(scored).collect()}
    assert rates == {7: (2, 2, 1.0, True), 8: (2, 0, 0.0, False)}
