"""Segment means, levels and names on hand-made households."""

from __future__ import annotations

import pytest

from basketry.operators import profiles as pr


def _levels(spark, levels):
    return spark.createDataFrame([(5, f, v) for f, v in levels.items()], "segment_id int, feature string, level string")


@pytest.mark.parametrize("number", range(len(pr.SEGMENT_NAMES)))
def test_every_name_is_given_to_the_levels_it_asks_for(spark, number):
    name, levels = pr.SEGMENT_NAMES[number]
    named = pr.segment_naming(_levels(spark, {f: "typical" for f in pr.NAMING_FEATURES} | levels)).first()
    assert (named["segment_id"], named["name"]) == (5, name)


def test_mainstream_without_a_fitting_name(spark):
    typical = pr.segment_naming(_levels(spark, {"monetary": "typical", "colour": "high"})).first()
    assert tuple(typical) == (5, pr.MAINSTREAM, {"monetary": "typical"})


def test_profile_of_worked_households(spark):
    features = spark.createDataFrame([(1, 1.0, 5.0, None), (2, 3.0, 5.0, 4.0), (3, 8.0, 5.0, None), (4, 8.0, 5.0, None)],
                                     "household_key long, a double, b double, c double")
    segments = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1)], "household_key long, segment_id int")
    found = {(r["segment_id"], r["feature"]): r for r in
             pr.segment_feature_profile(features, segments, ["a", "b", "c"]).collect()}
    assert len(found) == 6
    low, high, flat, thin = found[0, "a"], found[1, "a"], found[0, "b"], found[0, "c"]
    assert (low["segment_mean"], low["population_mean"], low["delta"], low["level"]) == (2.0, 5.0, -3.0, "low")
    assert low["spread"] == pytest.approx((38 / 3) ** 0.5) and high["level"] == "high"
    assert (flat["spread"], flat["level"]) == (1.0, "typical")
    assert (thin["segment_mean"], thin["spread"], thin["level"]) == (4.0, None, "typical")
    radar = {(r["segment_id"], r["feature"]): tuple(r)[2:] for r in pr.radar_values(features, segments, ["a"]).collect()}
    assert radar == {(0, "a"): (0.4, 1.0), (1, "a"): (1.0, 0.625)}
