"""Test groups, repurchase days and the assistant report on hand-made rows.  Questions and answers are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from basketry.operators import answers as ans
from basketry.operators import experiments as ex
from basketry.operators.repurchase import household_repurchase_due


@pytest.mark.parametrize("ranges", [1000, 7])
def test_groups_are_pairs_of_neighbours_by_spend(spark, monkeypatch, ranges):
    monkeypatch.setattr(ex.places_by_spend, "__defaults__", (ranges,))
    rng = random.Random(4)
    spend = {h: round(rng.choice([0.0, 0.0, rng.random() * 900]), 2) for h in range(801)}
    txn = spark.createDataFrame([(h, s) for h, s in spend.items()], "household_key long, SALES_VALUE double")
    segments = spark.createDataFrame([(h, min(h % 5, 2)) for h in spend], "household_key long, segment_id int")
    found = {r["household_key"]: r for r in ex.campaign_test_groups(txn, segments).collect()}
    again = ex.campaign_test_groups(txn.repartition(5), segments.orderBy("segment_id")).collect()
    assert {r["household_key"]: r for r in again} == found
    assert {r["household_key"]: r for r in ex.campaign_test_groups(txn, segments, seed=7).collect()} != found
    first, full = 0, 0
    for segment in range(3):
        order = sorted((h for h in spend if min(h % 5, 2) == segment), key=lambda h: (-spend[h], h))
        assert [found[h]["pair_no"] for h in order] == [k // 2 + 1 for k in range(len(order))]
        for a, b in zip(order[::2], order[1::2]):
            assert {found[a]["test_group"], found[b]["test_group"]} == {"treatment", "control"}
            first, full = first + (found[a]["test_group"] == "treatment"), full + 1
    assert abs(first / full - 0.5) <= 2 / full ** 0.5


def test_due_day_follows_the_usual_gap(spark):
    bought = [(1, 5, day, 1) for day in (3, 10, 10, 24, 30)] + [(1, 5, 35, 0), (1, 5, 36, -1), (2, 5, 40, 1)]
    txn = spark.createDataFrame(bought, "household_key long, PRODUCT_ID long, DAY int, QUANTITY int")
    assert [tuple(r) for r in household_repurchase_due(txn).collect()] == [(1, 5, 4, 7.0, 30, 37.0, 3.0)]
    more = spark.createDataFrame(bought + [(1, 5, 40, 2)], txn.schema)
    assert tuple(household_repurchase_due(more).first())[2:4] == (5, 8.5)


def test_assistant_report_counts_each_question_once(spark):
    noon = dt.datetime(2025, 3, 1, 23, 59, tzinfo=dt.timezone.utc)

    def later(seconds):
        return noon + dt.timedelta(seconds=seconds)

    questions = spark.createDataFrame(
        [(k, noon, text) for k, text in enumerate(["tell me more"] * 5 + ["How large is segment 4?", None])],
        "question_id long, asked_at timestamp, question string")
    answers = spark.createDataFrame(
        [(0, 1, later(2), "5 left", "It is 5"), (0, 1, later(2), "5 left", "It is 5"), (1, 1, later(3), "none", "It is 6 or 7"),
         (1, 2, later(9), "6", "It is 6"), (2, 1, later(-4), "none", "It is 8"), (3, 1, later(4.5), "none", None),
         (5, 1, later(1), "4", "It is 4"), (99, 1, later(1), "none", "It is 9")],
        "question_id long, attempt int, answered_at timestamp, context string, answer string")
    found = {r["route"]: tuple(r)[2:] for r in ans.assistant_quality_report(questions, answers).collect()}
    lookup = {r["question_id"]: r["route"] for r in ans.question_routing(questions).collect()}
    assert lookup[5] != lookup[0] and lookup[6] == lookup[0]
    assert found == {lookup[0]: (6, 1, 1, 1, 3, 3, 4.5), lookup[5]: (1, 1, 0, 0, 0, 0, 1.0)}
    assert {r["asked_on"] for r in ans.assistant_quality_report(questions, answers).collect()} == {noon.date()}
