"""Repeatable k-means, output folders of their own and results that don't depend on the time zone."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import numpy as np
import pytest

from basketry.operators import clustering as cl
from basketry.operators import household as hh
from basketry.operators import kmeans as km
from basketry.operators import mixture as mx
from basketry.plans import jobs, refresh
from basketry.plans import segmentation as seg


@pytest.fixture(scope="module")
def features(spark):
    rng = np.random.default_rng(1)
    rows = [(int(k), *map(float, rng.normal(size=3) + 4 * (k % 3))) for k in range(300)]
    return spark.createDataFrame(rows, "household_key long, a double, b double, c double")


def test_kmeans_is_the_same_for_any_row_order_and_leaves_each_household_nearest(features):
    names = ["a", "b", "c"]
    runs = [cl.kmeans_fit(rows, names, 5).labels.toPandas().set_index("household_key")["segment_id"].sort_index()
            for rows in (features, features.orderBy("b").repartition(7))]
    assert runs[0].equals(runs[1]) and set(runs[0]) == set(range(5))
    x = features.toPandas().set_index("household_key").sort_index()
    means = x.groupby(runs[0]).mean().to_numpy()
    distances = ((x.to_numpy()[:, None] - means) ** 2).sum(axis=2)
    assert (distances[np.arange(len(x)), runs[0]] <= distances.min(axis=1) + 1e-9).all()


def test_sweep_silhouette_equals_that_of_its_labels(features):
    names = ["a", "b", "c"]
    sweep = cl.kmeans_k_sweep(features, names, (2, 3, 4), starts=3, samples=cl.bootstrap_samples(features, 2))
    selected = next(r for r in sweep.rows if r[4])
    assert selected[0] == 3
    assert selected[3] == pytest.approx(cl.silhouette_squared(features, names, sweep.labels).first()["silhouette"])
    runs = cl.bootstrap_stability(sweep, 2, starts=3)
    assert [(r[0], r[1]) for r in runs] == [(0, 240), (1, 240)] and all(r[2] > 0.9 for r in runs)
    assert cl.bootstrap_stability(sweep, 0) == []


def test_whole_segmentation_with_and_without_cross_checks(features):
    whole = seg.segment_households(features, (3, 4), bootstrap_runs=2)
    assert whole.selected_k == 3 and whole.gmm_ari > 0.9 and whole.mean_bootstrap_ari > 0.9
    plain = seg.segment_households(features, (3, 4), gmm_check=False, bootstrap_runs=0)
    assert (plain.gmm_ari, plain.mean_bootstrap_ari, plain.silhouette) == (None, None, whole.silhouette)
    assert sorted(plain.segments.collect()) == sorted(whole.segments.collect())
    profiles = seg.segment_profiles(features, whole.segments, seg.run_metadata(whole)).collect()
    assert [p["size"] for p in profiles] == [100, 100, 100] and profiles[0]["metadata"]["selected_k"] == 3


def test_fewer_distinct_households_than_segments(spark):
    same = spark.createDataFrame([(k, float(k % 2)) for k in range(10)], "household_key long, a double")
    labels = cl.kmeans_fit(same, ["a"], 4, starts=2).labels.collect()
    assert {r["segment_id"] for r in labels} == {0, 1}
    assert cl.kmeans_fit(same.limit(0), ["a"], 4) is None


@pytest.mark.parametrize("task_rows", [4, 50])
def test_many_small_tasks_give_the_same_fits(features, task_rows):
    names = ["a", "b", "c"]
    tables = [km.fit_table(features, names, cl.bootstrap_samples(features, 2)),
              km.fit_table(features.repartition(5), names, cl.bootstrap_samples(features, 2), task_rows)]
    wanted = [(3, None), (5, None), (5, 1)]
    one, other = ([(f.start, f.centers.tolist(), f.numbers.tolist()) for f in km.run_fits(t, wanted, 42, 4)]
                  for t in tables)
    assert [f[2] for f in one] == [f[2] for f in other]
    assert all(np.allclose(a[1], b[1], atol=1e-12) for a, b in zip(one, other))


def test_fits_go_on_after_the_sample(features, monkeypatch):
    monkeypatch.setattr(km, "drawn_rows", lambda table, seed: np.array([[0.0, 0, 0], [0.1, 0, 0], [9, 9, 9]]))
    fit, = km.run_fits(km.fit_table(features, ["a", "b", "c"]), [(3, None)], 1, 2)
    x = features.toPandas().set_index("household_key")
    label = ((x.to_numpy()[:, None] - fit.centers) ** 2).sum(axis=2).argmin(axis=1)
    assert np.allclose(fit.centers, [x[label == c].mean() for c in range(3)])
    assert fit.inertia == pytest.approx(((x.to_numpy() - fit.centers[label]) ** 2).sum())


def test_mixture_finds_the_groups_and_repeats_itself(features):
    names = ["a", "b", "c"]
    runs = []
    for rows in (features, features.orderBy("c").repartition(6)):
        labels, likelihood = cl.gmm_labels(km.fit_table(rows, names), 3, starts=3)
        runs.append((labels.toPandas().set_index("household_key")["gmm_label"].sort_index(), likelihood))
    assert runs[0][0].equals(runs[1][0]) and runs[0][1] == runs[1][1]
    found = runs[0][0]
    assert all(found[found.index % 3 == g].value_counts(normalize=True).iloc[0] > 0.95 for g in range(3))
    assert cl.gmm_labels(km.fit_table(features.limit(0), names), 3) is None


def test_starts_that_have_met_go_on_as_one():
    one, other = np.array([[0.0, 1], [2, 3]]), np.array([[0.0, 1], [2, 4]])
    fits = [km.Fit(2, 0, None, one), km.Fit(2, 1, None, one[::-1]), km.Fit(2, 2, None, other), km.Fit(2, 3, 0, one)]
    assert [f.start for f in km._apart(fits)] == [0, 2, 3]


def test_sums_keep_their_digits_however_coarse_the_step(features):
    table = km.fit_table(features, ["a", "b", "c"], task_rows=50)
    wide, fine = (km.summed(replace(table, step=step), lambda x, _: {0: (x * 1e-6).sum(axis=0)})[0]
                  for step in (2.0 ** -12, table.step))
    assert np.allclose(wide, fine, rtol=1e-9, atol=0)


def test_mixture_keeps_the_spread_of_households_far_from_the_average():
    x = np.random.default_rng(3).normal(size=(200, 3)) * 0.01 + 1e6
    fit = mx.Mixture(0, np.ones(1), x[:1].copy(), np.array([np.eye(3)]))
    for _ in range(3):
        mx._step(fit, mx._sums(x, fit))
    assert np.allclose(fit.covariances[0], np.cov((x - 1e6).T, bias=True) + mx.RIDGE * np.eye(3), atol=1e-8)


def test_similar_folders_have_outputs_of_their_own():
    paths = ["/data/shop-a", "/data/shop_a", "/data/shop/a", "/other/shop-a", "x" * 90 + "/d", "y" * 90 + "/d"]
    assert len({refresh.output_name(p) for p in paths}) == len(paths)
    assert refresh.output_name("/data/a/") == refresh.output_name("/data/a")


def test_delays_do_not_depend_on_the_session_time_zone(spark):
    at = dt.datetime(2024, 1, 5, 12, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(1, 1, at), (1, 5, at)], "WEEK_NO int, DAY int, ingested_at timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert tuple(hh.late_transaction_audit(rows).first()) == (1, 2, 1, 0.5, 4.5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_household_table_is_written_in_order(spark, sf001):
    keys = [r[0] for r in jobs.household_etl_job(spark, sf001).select("household_key").collect()]
    assert keys and keys == sorted(keys)


def test_rows_come_back_as_they_were_packed():
    x = np.random.default_rng(5).normal(size=(7, 3))
    packed = km.pack(x)
    assert np.array_equal(km.unpack(packed), x) and np.array_equal(km.unpack(packed.slice(2, 3)), x[2:5])


def test_many_fits_at_once_are_measured_as_one_by_one(monkeypatch):
    monkeypatch.setattr(km, "FITS_AT_ONCE", 3)
    rng = np.random.default_rng(5)
    x, samples = rng.normal(size=(60, 3)), rng.integers(0, 4, 60)
    fits = [km.Fit(2 + n % 3, n, [None, 0, 1][n % 3], x[n:n + 2 + n % 3]) for n in range(8)]
    found = km._measure(fits)(x, samples)
    for number, fit in enumerate(fits):
        rows = x if fit.sample is None else x[samples >> fit.sample & 1 == 1]
        away = ((rows[:, None] - fit.centers) ** 2).sum(axis=2)
        groups = [rows[away.argmin(axis=1) == c] for c in range(fit.k)]
        expected = [*map(len, groups), *np.ravel([g.sum(axis=0) for g in groups]),
                    *[(g ** 2).sum() for g in groups], away.min(axis=1).sum()]
        assert np.allclose(found[number], expected)


def test_driver_gets_one_sum_of_each_mixture(features, monkeypatch):
    table, got = km.fit_table(features, ["a", "b", "c"], task_rows=20), []
    kind = type(features)
    collect = kind.collect

    def counted(rows):
        found = collect(rows)
        got.extend([len(found)] if "total" in rows.columns else [])
        return found

    monkeypatch.setattr(kind, "collect", counted)
    mx.fit_mixture(table, 2, 42, 2)
    assert table.tasks > mx.DIRECT_TASKS and got and max(got) <= 2
