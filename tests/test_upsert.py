"""Household measures merged window by window equal those of all rows at once."""

from __future__ import annotations

import random

import pytest

from basketry.operators import household as hh
from basketry.plans import outputs, refresh
from tests.conftest import assert_same_rows

SCHEMA = "household_key long, BASKET_ID long, DAY int, PRODUCT_ID long, SALES_VALUE double, WEEK_NO int"


def _rows(rng, n, households):
    days = [rng.randrange(1, 90) for _ in range(n)]
    return [(rng.choice(households), rng.randrange(40), day, rng.randrange(12), rng.randrange(9) / 2, day // 7 + 1)
            for day in days]


def test_windows_add_up_and_a_repeated_one_changes_nothing(spark, tmp_path):
    rng, out = random.Random(5), str(tmp_path)
    windows = [_rows(rng, 200, range(20)), _rows(rng, 30, range(15, 25)), _rows(rng, 30, range(3))]
    everything = []
    for number, rows in enumerate(windows):
        everything += rows
        for _ in range(2):
            refresh.merge_window(spark.createDataFrame(rows, SCHEMA), out, f"w{number}")
        found = refresh.household_table(spark, out).collect()
        assert_same_rows(found, hh.household_etl(spark.createDataFrame(everything, SCHEMA)).collect())
    runs = outputs.committed_runs(spark, out, "households")
    assert len(runs) == 3
    written = [spark.read.parquet(f"{out}/households/{run}").select("household_key").collect() for run in runs]
    assert [{r[0] for r in rows} for rows in written] == [{r[0] for r in rows} for rows in windows]

    outputs.merge_parts(spark, out, "households", refresh.newest_states, most=3)
    assert len(outputs.live_parts(spark, out, "households")) == 1
    more = _rows(rng, 20, range(30))
    refresh.merge_window(spark.createDataFrame(windows[0], SCHEMA), out, "w0")
    refresh.merge_window(spark.createDataFrame(more, SCHEMA), out, "w3")
    assert_same_rows(refresh.household_table(spark, out).collect(),
                     hh.household_etl(spark.createDataFrame(everything + more, SCHEMA)).collect())


def test_a_stopped_merge_is_redone(spark, tmp_path, monkeypatch):
    rng, out = random.Random(6), str(tmp_path)
    first, second = _rows(rng, 50, range(5)), _rows(rng, 50, range(5))
    refresh.merge_window(spark.createDataFrame(first, SCHEMA), out, "a")
    with monkeypatch.context() as broken:
        def stop(_):
            raise RuntimeError("stopped for the test")
        broken.setattr(hh, "merged_states", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.merge_window(spark.createDataFrame(second, SCHEMA), out, "b")
    refresh.merge_window(spark.createDataFrame(second, SCHEMA), out, "b")
    assert_same_rows(refresh.household_table(spark, out).collect(),
                     hh.household_etl(spark.createDataFrame(first + second, SCHEMA)).collect())
