"""The refresh chain is finished after a stop, and readers see the tables of one run only."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from basketry.plans import outputs, refresh
from basketry.plans import segmentation as seg


@pytest.fixture()
def quick_segments(monkeypatch):
    """Segments by key instead of fits, so that only the chain is tested."""
    def by_key(features):
        keys = features.select("household_key", F.pmod("household_key", F.lit(4)).cast("int").alias("segment_id"),
                               F.lit(0.0).alias("pca_1"), F.lit(0.0).alias("pca_2"))
        return seg.SegmentationRun(keys, seg.feature_columns(features), 4)
    monkeypatch.setattr(seg, "segment_households", by_key)


def _run_of(spark, out, table):
    return os.path.dirname(os.path.dirname(outputs.read_latest_run(spark, out, table).inputFiles()[0])).split("/run-")[1]


def test_nothing_is_seen_before_the_first_run_ends(spark, tmp_path):
    run, finished = outputs.open_run(spark, str(tmp_path))
    outputs.write_committed(spark.range(3), run, "numbers")
    assert not finished and outputs.read_latest_run(spark, str(tmp_path), "numbers") is None
    assert outputs.open_run(spark, str(tmp_path)) == (run, False)
    outputs.commit_run(spark, run)
    assert outputs.read_latest_run(spark, str(tmp_path), "numbers").count() == 3
    assert outputs.open_run(spark, str(tmp_path)) == (run, True)
