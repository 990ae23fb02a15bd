"""Lapse risk on made-up households with habits of their own, some of whom stop buying."""

from __future__ import annotations

import json
import random

from basketry.plans import scoring

LAST = 70


def _lines(change_after=LAST):
    rng, lines = random.Random(2), []
    for household in range(600):
        habit, stop = rng.choice([0.15, 0.4, 0.9]), rng.randrange(10, 160)
        lines += [(household, week) for week in range(1, min(stop, LAST) + 1)
                  if rng.random() < habit and (week <= change_after or household % 2)]
    return [*lines, (0, LAST)]


def test_risk_beats_recency_and_does_not_see_the_future(spark, tmp_path):
    found = []
    for run, change in enumerate((LAST, LAST - 8)):
        txn = spark.createDataFrame(_lines(change), "household_key long, WEEK_NO int")
        rows = scoring.household_lapse_risk(spark, txn, str(tmp_path / str(run))).collect()
        assert {r["as_of_week"] for r in rows} == {LAST - 8, LAST}
        assert all(r["weeks_since"] < 12 and 0 <= r["lapse_risk"] <= 1 for r in rows)
        assert all((r["lapsed"] is None) == (r["as_of_week"] == LAST) for r in rows)
        found.append({r["household_key"]: r["lapse_risk"] for r in rows if r["as_of_week"] == LAST - 8})
    assert found[0] == found[1]
    quality = json.loads((tmp_path / "0" / "quality.json").read_text())
    assert quality["auc"] > quality["auc_of_weeks_since"] > 0.5 and quality["error"] < quality["error_of_share"]
    assert (tmp_path / "0" / "model").is_dir()


def test_without_lapses_there_is_no_model(spark, tmp_path):
    txn = spark.createDataFrame([(h, w) for h in range(3) for w in range(1, 40)], "household_key long, WEEK_NO int")
    assert {r["lapse_risk"] for r in scoring.household_lapse_risk(spark, txn, str(tmp_path / "a")).collect()} == {0.5}
    assert scoring.household_lapse_risk(spark, txn.limit(0), str(tmp_path / "b")).collect() == []
