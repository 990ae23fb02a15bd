"""The bounded card search against scores of all cards.  All texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from basketry.operators import retrieval as ret

COMMON, RARE = ["spend", "lift", "promo", "segment"], [f"word{k}" for k in range(40)]


def _text(rng, common, rare):
    return " ".join(rng.choices(COMMON, k=common) + rng.choices(RARE, k=rare))


def _vectors(texts, idf):
    for text in texts:
        weights = {t: n * idf[t] for t, n in Counter(re.findall("[a-z0-9]+", text)).items() if t in idf}
        norm = math.sqrt(sum(w * w for w in weights.values())) or 1
        yield {t: w / norm for t, w in weights.items()}


def test_best_cards_are_those_of_a_full_comparison(spark):
    rng = random.Random(11)
    cards = sorted({_text(rng, 9, 4) for _ in range(150)} | {"word1 word2", "spend", "no such thing"})
    asked = sorted({_text(rng, 3, rng.randrange(4)) for _ in range(60)} | {"nothing known", "no such thing"})
    seen = Counter(t for c in cards for t in set(c.split()))
    idf = {t: math.log((len(cards) + 1) / (n + 1)) for t, n in seen.items()}
    known = list(_vectors(cards, idf))
    expected = {}
    for question, weights in zip(asked, _vectors(asked, idf), strict=True):
        scores = [(-round(sum(w * card.get(t, 0) for t, w in weights.items()), 12), text)
                  for text, card in zip(cards, known, strict=True)]
        expected[question] = sorted(scores)[:3]
    answers = spark.createDataFrame([("\n\n---\n\n".join(cards[k::7]),) for k in range(7)], "context string")
    questions = spark.createDataFrame([(f" {q.upper()}",) for q in asked] + [(None,), (" ",)], "question string")
    found = {}
    for row in ret.nearest_cards(questions, answers).orderBy("question", "rank").collect():
        found.setdefault(row["question"], []).append((-round(row["score"], 12), row["card"]))
    assert {q: [c for _, c in best] for q, best in found.items()} == {q: [c for _, c in best] for q, best in expected.items()}
    assert all(a[0] == pytest.approx(b[0]) for q in asked for a, b in zip(found[q], expected[q], strict=True))


def test_terms_that_cannot_lead_to_a_best_card(spark):
    offered = spark.createDataFrame([(c, "rare", 0.9 - c / 100) for c in range(3)] + [(c, "common", 0.1) for c in range(99)],
                                    "card_id long, term string, card_weight double")
    sought = spark.createDataFrame([(1, "rare", 0.8), (1, "common", 0.6), (2, "common", 1.0)],
                                   "id long, term string, weight double")
    found = {(r["id"], r["term"]): r for r in ret.promising_terms(sought, offered, 3).collect()}
    assert {key: r["leading"] for key, r in found.items()} == {(1, "rare"): True, (1, "common"): False, (2, "common"): True}
    assert found[1, "rare"]["floor"] == pytest.approx(0.8 * 0.88) and found[1, "rare"]["rest"] == pytest.approx(0.06)


def test_each_block_of_cards_returns_only_its_best(spark, monkeypatch):
    monkeypatch.setattr(ret, "BLOCK_CARDS", 20)
    monkeypatch.setattr(ret, "BLOCK_QUESTIONS", 2)
    offered = spark.createDataFrame([(c, "spend", (c % 90 + 1) / 100) for c in range(200)],
                                    "card_id long, term string, card_weight double")
    terms = spark.createDataFrame([(q, "spend", 1.0, 0.0) for q in range(5)],
                                  "id long, term string, weight double, floor double")
    found = ret.best_by_block(terms, offered, 3).collect()
    assert len(found) <= 5 * 10 * 3
    for q in range(5):
        best = sorted((-r["score"], r["card_id"]) for r in found if r["id"] == q)[:3]
        assert best == [(-0.9, 89), (-0.9, 179), (-0.89, 88)]


def test_many_cards_are_compared_without_sending_all_pairs(spark):
    offered = spark.range(6000).selectExpr("id AS card_id", "'spend' AS term", "(id % 90 + 1) / 100D AS card_weight")
    terms = spark.createDataFrame([(q, "spend", 1.0, 0.0) for q in range(5)],
                                  "id long, term string, weight double, floor double")
    found = ret.best_by_block(terms, offered, 3)
    assert "Cartesian" not in found._jdf.queryExecution().toString()
    assert sorted((r["id"], r["card_id"], r["score"]) for r in found.collect()) == [
        (q, card, 0.9) for q in range(5) for card in (89, 179, 269)]
