"""Campaign uplift against plain statistics of the household-campaign pairs."""

from __future__ import annotations

import random
import statistics

import pytest

from basketry.operators import personalize as per


def test_pooled_interval_is_that_of_all_pairs(spark):
    rng = random.Random(3)
    pairs = [(h, c, int(rng.random() < c / 4), rng.random() * 100 * c) for h in range(60) for c in (1, 2, 3, 4)]
    spend = spark.createDataFrame(pairs, "household_key long, campaign int, exposed int, campaign_spend double")
    segments = spark.createDataFrame([(h, h % 2) for h in range(60)], "household_key long, segment_id int")
    found = {(r["segment_id"], r["campaign"]): r for r in per.campaign_uplift(spend, segments).collect()}
    assert set(found) == {(s, c) for s in (0, 1) for c in (None, 1, 2, 3)}  # everyone received the fourth
    for (segment, campaign), row in found.items():
        sides = [[x for h, c, e, x in pairs if e == side and h % 2 == segment and c in ((campaign,) if campaign else (1, 2, 3))]
                 for side in (1, 0)]
        (treated, control), rise = sides, statistics.mean(sides[0]) - statistics.mean(sides[1])
        half = 1.96 * sum(statistics.variance(side) / len(side) for side in sides) ** 0.5
        assert (row["scope"], row["treated_n"], row["control_n"]) == (
            "campaign" if campaign else "pooled", len(treated), len(control))
        assert [row["incremental_spend"], row["ci_lower"], row["ci_upper"]] == pytest.approx([rise, rise - half, rise + half])
        assert row["pct"] == pytest.approx(100 * rise / statistics.mean(control))


def test_a_single_pair_has_no_interval(spark):
    spend = spark.createDataFrame([(1, 7, 1, 5.0), (2, 7, 0, 2.0), (3, 7, 0, 4.0)],
                                  "household_key long, campaign int, exposed int, campaign_spend double")
    segments = spark.createDataFrame([(1, 0), (2, 0), (3, 0)], "household_key long, segment_id int")
    for row in per.campaign_uplift(spend, segments).collect():
        assert (row["incremental_spend"], row["ci_lower"], row["ci_upper"], row["pct"]) == (2.0, 2.0, 2.0, pytest.approx(200 / 3))
