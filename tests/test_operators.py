"""Operators on small hand-built tables, including odd rows (NULLs, repeats, zeros)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.functions.numbers import number_tokens
from basketry.functions.text import plain_number, safe_name
from basketry.operators import answers as ans
from basketry.operators import clustering as cl
from basketry.operators import household as hh
from basketry.operators import personalize as per
from basketry.operators import profiles as pr
from basketry.operators.retrieval import score_to_distance

TXN = ("household_key long, BASKET_ID long, DAY int, PRODUCT_ID long, SALES_VALUE double, "
       "WEEK_NO int, STORE_ID long, RETAIL_DISC double, COUPON_DISC double")


def txn(spark, rows):
    return spark.createDataFrame(rows, TXN)


def test_household_etl_nine_single_line_baskets(spark):
    rows = [(1, b, w, 100 + b % 3, 10.0, w, 1, 0.0, 0.0) for b, w in
            [(1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (6, 2), (7, 3), (8, 3), (9, 3)]]
    r = hh.household_etl(txn(spark, rows)).first()
    assert (r.n_baskets, r.n_trips, r.tenure_weeks, r.avg_basket_size) == (9, 3, 3, 1.0)


def test_household_etl_counts_repeated_rows(spark):
    rows = [(1, 1, 1, 5, 2.0, 1, 1, 0.0, 0.0)] * 2 + [(1, 2, 1, 5, 0.0, 1, 1, 0.0, 0.0)]
    r = hh.household_etl(txn(spark, rows)).first()
    assert r.total_spend == 4.0 and r.avg_basket_size == 1.5 and r.n_unique_products == 1


def test_rfm_worked_example(spark):
    rows = [(1, 1, 1, 1, 100.0, 76, 1, 0.0, 0.0)]
    for d in range(2, 11):
        rows.append((1, d, d, 1, 0.0, 76 + (19 if d == 10 else 0), 1, 0.0, 0.0))
    rows.append((2, 99, 500, 1, 0.0, 100, 1, 0.0, 0.0))
    out = {r.household_key: r for r in hh.household_rfm(txn(spark, rows)).collect()}
    assert out[1].recency == 5 and out[1].frequency == 0.5 and out[1].monetary == 10.0


def test_price_sensitivity_zero_guard_and_nulls(spark):
    rows = [(1, 1, 1, 1, 100.0, 1, 1, -10.0, -2.0), (2, 2, 1, 1, 0.0, 1, 1, -1.0, None)]
    out = {r.household_key: r for r in hh.price_sensitivity(txn(spark, rows)).collect()}
    assert out[1].price_sensitivity == pytest.approx(0.12)
    assert out[2].price_sensitivity == 0.0 and out[2].total_discount == 0.0


def test_campaign_response_ratio(spark):
    t = txn(spark, [(h, h, 1, 1, 1.0, 1, 1, 0.0, 0.0) for h in (1, 2, 3)])
    camp = spark.createDataFrame([(1, c) for c in range(8)] + [(3, 1)] * 0, "household_key long, CAMPAIGN int")
    red = spark.createDataFrame([(1, 1)] * 4 + [(3, 1)] * 2, "household_key long, COUPON_UPC long")
    out = {r.household_key: r.promo_responsiveness
           for r in hh.campaign_coupon_response(t, camp, red).collect()}
    assert out == {1: 0.5, 2: 0.0, 3: 0.0}


def test_promo_exposure_counts_pairs(spark):
    t = txn(spark, [(1, 1, 1, 7, 1.0, 1, 1, 0.0, 0.0)] * 2 + [(2, 2, 1, 8, 1.0, 1, 1, 0.0, 0.0)])
    causal = spark.createDataFrame(
        [(7, 1, 1, " 3", "A"), (7, 1, 1, "A", "0 "), (7, 1, 1, None, None)],
        "PRODUCT_ID long, STORE_ID long, WEEK_NO int, DISPLAY string, MAILER string")
    out = {r.household_key: r for r in hh.promo_exposure(t, causal).collect()}
    assert out[1].n_matched == 6
    assert out[1].display_exposure_rate == pytest.approx(1 / 3)
    assert out[1].mailer_exposure_rate == pytest.approx(1 / 3)
    assert out[2].n_matched == 0 and out[2].display_exposure_rate == 0.0


def test_safe_name(spark):
    df = spark.createDataFrame([("MISC. TRANS.",), ("  ",), ("DELI-CAFÉ",), (" grocery ",)], "d string")
    assert [r[0] for r in df.select(safe_name(F.col("d"))).collect()] == \
        ["misc_trans", "unknown", "deli_caf", "grocery"]


def test_plain_number(spark):
    df = spark.createDataFrame([(2.0,), (0.0012,), (-3.25,), (0.00001,), (12345678.9,)], "x double")
    assert [r[0] for r in df.select(plain_number(F.col("x"), 4)).collect()] == \
        ["2.0", "0.0012", "-3.25", "0.0", "12345678.9"]


def test_lift_and_uplift_formulas(spark):
    # two segments of 10 households; product 5 bought by 2 in segment 0, 1 in segment 1
    rows = [(h, h, 1, 5, 1.0, 1, 1, 0.0, 0.0) for h in (0, 2, 1)]
    rows += [(h, 100 + h, 1, 6, 1.0, 1, 1, 0.0, 0.0) for h in range(20)]
    t = txn(spark, rows)
    segs = hh.households(t).select("household_key", (F.col("household_key") % 2).cast("int").alias("segment_id"))
    out = {(r.segment_id, r.product_id): r for r in per.product_lift(t, segs, min_buyers=1).collect()}
    assert out[(0, 5)].lift == pytest.approx((2 / 10) / (3 / 20))
    assert out[(0, 6)].lift == pytest.approx(1.0)


def test_uplift_interval(spark):
    treated = [120.0, 130.0, 110.0, 125.0]
    control = [90.0, 95.0, 100.0, 92.0]
    rows = [(i, 1, 1, v) for i, v in enumerate(treated)] + [(10 + i, 1, 0, v) for i, v in enumerate(control)]
    spend = spark.createDataFrame(rows, "household_key long, campaign int, exposed int, campaign_spend double")
    segs = spend.select("household_key", F.lit(0).alias("segment_id"))
    rows = {r.scope: r for r in per.campaign_uplift(spend, segs).collect()}
    d = rows["campaign"].incremental_spend
    assert d == pytest.approx(27.0)
    assert rows["campaign"].ci_lower < d < rows["campaign"].ci_upper
    assert rows["pooled"].treated_n == 4


def test_uplift_skips_one_sided_campaign(spark):
    rows = [(1, 1, 1, 10.0), (2, 1, 1, 20.0), (1, 2, 1, 5.0), (2, 2, 0, 0.0)]
    spend = spark.createDataFrame(rows, "household_key long, campaign int, exposed int, campaign_spend double")
    segs = spend.select("household_key", F.lit(0).alias("segment_id")).distinct()
    out = per.campaign_uplift(spend, segs).collect()
    kept = {(r.scope, r.campaign) for r in out}
    assert kept == {("campaign", 2), ("pooled", None)}
    camp = [r for r in out if r.scope == "campaign"][0]
    assert camp.pct == 0.0 and camp.ci_lower == camp.ci_upper == 5.0


def test_segment_sizes_and_flag(spark):
    segs = spark.createDataFrame([(i, 0) for i in range(5)] + [(100 + i, 1) for i in range(100)],
                                 "household_key long, segment_id int")
    out = {r.segment_id: r.low_confidence for r in pr.segment_sizes(segs).collect()}
    assert out == {0: True, 1: False}


def test_adjusted_rand_index_laws(spark):
    rows = [(i, i % 3, (i * 7) % 4) for i in range(60)]
    df = spark.createDataFrame(rows, "household_key long, a int, b int")
    ab = pr.adjusted_rand_index(df, "a", "b").first().ari
    ba = pr.adjusted_rand_index(df, "b", "a").first().ari
    same = pr.adjusted_rand_index(df.withColumn("c", F.col("a") + 10), "a", "c").first().ari
    assert ab == pytest.approx(ba) and same == pytest.approx(1.0)


def test_bootstrap_sample_exact_size_and_repeatable(spark):
    pop = spark.range(1, 1001).withColumnRenamed("id", "household_key")
    a = {r[0] for r in cl.bootstrap_sample(pop, seed=1).collect()}
    b = {r[0] for r in cl.bootstrap_sample(pop, seed=1).collect()}
    c = {r[0] for r in cl.bootstrap_sample(pop, seed=2).collect()}
    assert len(a) == 800 and a == b and a != c and a <= set(range(1, 1001))


def _planted(spark, n=200):
    rows = [(k, float((k % 4) * 10 + (k % 7) / 7), float(((k * k) % 4) * 10 + (k % 11) / 11)) for k in range(n)]
    return spark.createDataFrame(rows, "household_key long, x double, y double")


def test_silhouette_matches_brute_force(spark):
    df = _planted(spark, 80)
    labels = df.select("household_key", (F.col("household_key") % 3).cast("int").alias("segment_id"))
    fast = cl.silhouette_squared(df, ["x", "y"], labels).first().silhouette
    pts = {r.household_key: (r.x, r.y) for r in df.collect()}
    lab = {k: k % 3 for k in pts}
    total = 0.0
    for i, (xi, yi) in pts.items():
        by = {}
        for j, (xj, yj) in pts.items():
            if i != j:
                by.setdefault(lab[j], []).append((xi - xj) ** 2 + (yi - yj) ** 2)
        a = sum(by[lab[i]]) / len(by[lab[i]])
        b = min(sum(v) / len(v) for c, v in by.items() if c != lab[i])
        total += (b - a) / max(a, b)
    assert fast == pytest.approx(total / len(pts), rel=1e-9)


def _euclidean_silhouette(points, label):
    x, label = np.array(points, float), np.array(label)
    away = np.sqrt(((x[:, None] - x) ** 2).sum(axis=2))
    means = np.stack([away[:, label == c].sum(axis=1) / np.maximum((label == c).sum() - (label == c), 1)
                      for c in np.unique(label)], axis=1)
    row = np.arange(len(x))
    own = means[row, label].copy()
    means[row, label] = np.inf
    return ((means.min(axis=1) - own) / np.maximum(means.min(axis=1), own)).mean()


@pytest.mark.parametrize(("n", "first", "whole"), [(60, 250, True), (3000, 40, False), (3000, 5000, True)])
def test_euclidean_silhouette_stays_within_its_tolerance(spark, n, first, whole):
    rng = np.random.default_rng(n)
    label = np.minimum(np.arange(n) % 5, 2)
    points = rng.normal(size=(n, 2)) + 1.5 * label[:, None]
    df = spark.createDataFrame([(k, *map(float, p)) for k, p in enumerate(points)], "household_key long, x double, y double")
    labels = spark.createDataFrame([(k, int(c)) for k, c in enumerate(label)], "household_key long, segment_id int")
    found = cl.silhouette_euclidean(df, ["x", "y"], labels, first_rows=first).first()
    assert found.n_households == n and (found.n_used == n or not whole)
    assert found.silhouette == pytest.approx(_euclidean_silhouette(points, label), abs=1e-6 if whole else 0.02)
    assert cl.silhouette_euclidean(df.limit(0), ["x", "y"], labels).first().silhouette is None


def test_kmeans_recovers_planted_groups(spark):
    df = spark.createDataFrame([(k, float((k % 4) * 10 + (k % 5) / 10), float((k % 4) * -7)) for k in range(120)],
                               "household_key long, x double, y double")
    fit = cl.kmeans_fit(df, ["x", "y"], 4, starts=3)
    labels = fit.labels.select("household_key", "segment_id")
    truth = df.select("household_key", (F.col("household_key") % 4).alias("g"))
    ari = pr.adjusted_rand_index(labels.join(truth, "household_key"), "segment_id", "g").first().ari
    assert ari == pytest.approx(1.0)
    assert sorted(r[0] for r in labels.select("segment_id").distinct().collect()) == [0, 1, 2, 3]


def test_pca_laws(spark):
    df = _planted(spark, 100)
    z = cl.standardize(df, ["x", "y"])
    coords = cl.pca_coordinates(z, ["x", "y"]).toPandas()
    assert abs(coords.pca_1.mean()) < 1e-9 and abs(coords.pca_2.mean()) < 1e-9
    assert abs(coords[["pca_1", "pca_2"]].corr().iloc[0, 1]) < 1e-6
    assert coords.pca_1.var() >= coords.pca_2.var()


def test_number_tokens(spark):
    # made-up answer texts for the test
    df = spark.createDataFrame([
        ("Segment 2 has 67 households and +44.3% incremental spend.",),
        ("1,692 shoppers, 12 PCT off, -7.5 pct, x12 and 3rd",),
        (None,)], "t string")
    got = [r[0] for r in df.select(number_tokens(F.col("t"))).collect()]
    assert got == [["2", "67", "44.3"], ["1", "692", "12", "-7.5"], []]


def test_verdicts_and_final_answer(spark):
    # made-up answers and contexts for the test
    ctx = "lift 10.66 and segment rate 0.149; spend 44.3%"
    answers = spark.createDataFrame([
        (1, 1, ctx, "Lift is 10.66 with rate 0.149."),
        (2, 1, ctx, "Uplift was 99.9% last year."),
        (2, 2, ctx, "Uplift was 44.3%."),
        (3, 1, ctx, "It grew 99.9%."),
        (3, 2, ctx, "It grew 77 pct."),
        (3, 2, ctx, "It grew 77 pct."),
        (4, 1, ctx, None)], "question_id long, attempt int, context string, answer string")
    v = {(r.question_id, r.attempt): r for r in ans.answer_verdicts(answers).collect()}
    assert v[(1, 1)].validated and v[(2, 1)].unsupported == ["99.9"] and v[(4, 1)].validated
    questions = spark.createDataFrame([(q,) for q in (1, 2, 3, 4, 5)], "question_id long")
    final = {r.question_id: r for r in ans.final_answer_select(questions, answers).collect()}
    assert final[2].final_answer == "Uplift was 44.3%." and not final[2].refused
    assert final[3].refused and final[3].final_answer == ans.REFUSAL_TEXT
    assert final[3].debug_raw_answer == "It grew 77 pct." and final[3].n_attempts == 2
    assert final[4].final_answer is None and not final[4].refused
    assert final[5].n_attempts == 0 and final[5].final_answer is None and not final[5].refused


def test_routing_examples(spark):
    qs = spark.createDataFrame([(1, "what's segment 2's uplift"), (2, "who are promo-sensitive shoppers"),
                                (3, "target list for 7"), (4, "Compare segment 3 and segment 5"),
                                (5, None), (6, "segment4 profile")], "question_id long, question string")
    out = {r.question_id: r for r in ans.question_routing(qs).collect()}
    assert (out[1].route, out[1].segment_id) == ("lookup", 2)
    assert out[2].route == "search" and not out[2].needs_model
    assert (out[3].route, out[3].segment_id) == ("lookup", 7)
    assert out[4].segment_id == 3
    assert (out[5].route, out[5].needs_model, out[5].segment_id) == ("search", False, None)
    assert out[6].route == "search" and out[6].needs_model


def test_repeated_question_reuse(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1)
    qs = spark.createDataFrame([(1, t0, " What IS it? "), (2, t0 + dt.timedelta(1), "what is it?"),
                                (3, t0, None), (4, t0 - dt.timedelta(1), " WHAT is it?")],
                               "question_id long, asked_at timestamp, question string")
    out = {r.question_id: r for r in ans.repeated_question_reuse(qs).collect()}
    assert out[2].source_question_id == 4 and out[1].is_repeat and not out[4].is_repeat
    assert out[3].normalized is None and out[3].source_question_id == 3


def test_history_block(spark):
    qs = spark.createDataFrame([(i, "s", i, f"q{i}") for i in range(5)] + [(9, "t", 0, "solo")],
                               "question_id long, session_id string, turn int, question string")
    final = spark.createDataFrame([(i, f"a{i}") for i in range(5) if i != 1] + [(9, "x")],
                                  "question_id long, final_answer string")
    out = {r.question_id: r for r in ans.conversation_history_block(qs, final).collect()}
    assert out[0].n_turns == 0 and out[0].history == ""
    assert out[4].n_turns == 3
    assert out[4].history == "Prior conversation:\nQ: q0\nA: a0\n\nQ: q2\nA: a2\n\nQ: q3\nA: a3\n\n"


def test_score_to_distance(spark):
    df = spark.createDataFrame([(0.9,), (1.5,)], "s double")
    assert [round(r[0], 9) for r in df.select(score_to_distance(F.col("s"))).collect()] == [0.1, 1.5]
