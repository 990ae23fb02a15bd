"""Answer audits on the sf0.01 logs against a plain-Python version of the rules."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest

from basketry.operators import answers as ans
from basketry.operators import retrieval as ret

NUM = re.compile(r"(?<![A-Za-z0-9_])-?[0-9]+(?:\.[0-9]+)?(?:%|\s*(?:percent|pct))?(?![A-Za-z0-9_])", re.I)
REFUSAL = ("I do not have enough grounded data in the retrieved segment context to answer that "
           "question with validated numbers.")


def numbers(text):
    if text is None:
        return []
    return [re.sub(r"[^0-9.\-]", "", m.group(0)) for m in NUM.finditer(text)]


def supported(n, ctx):
    if ctx is None:
        return False
    if n in ctx:
        return True
    x = float(n)
    return any(abs(x - float(v)) < max(0.01, 0.01 * abs(float(v))) for v in numbers(ctx))


@pytest.fixture(scope="module")
def logs(sf001):
    a = pd.read_parquet(os.path.join(sf001, "chat_answers.parquet"))
    q = pd.read_parquet(os.path.join(sf001, "chat_questions.parquet"))
    return q, a.drop_duplicates(["question_id", "attempt"])


def test_verdicts(spark, sf001, logs):
    _, a = logs
    got = {(r.question_id, r.attempt): r for r in
           ans.answer_verdicts(spark.read.parquet(os.path.join(sf001, "chat_answers.parquet"))).collect()}
    assert len(got) == len(a)
    for row in a.itertuples():
        ans_text = row.answer if isinstance(row.answer, str) else None
        nums = numbers(ans_text)
        bad = [n for n in nums if not supported(n, row.context)]
        g = got[(row.question_id, row.attempt)]
        assert g.numbers_found == nums and g.unsupported == bad and g.validated == (not bad)


def test_final_answer(spark, sf001, logs):
    q, a = logs
    verdict = {}
    for row in a.itertuples():
        text = row.answer if isinstance(row.answer, str) else None
        verdict.setdefault(row.question_id, {})[row.attempt] = (
            text, all(supported(n, row.context) for n in numbers(text)))
    got = {r.question_id: r for r in ans.final_answer_select(
        spark.read.parquet(os.path.join(sf001, "chat_questions.parquet")),
        spark.read.parquet(os.path.join(sf001, "chat_answers.parquet"))).collect()}
    for qid in q.question_id:
        v = verdict.get(qid, {})
        if 1 in v and v[1][1]:
            final = v[1][0]
        elif 2 in v and v[2][1]:
            final = v[2][0]
        elif v:
            last = v[max(v)][0]
            final = REFUSAL if last else last
        else:
            final = None
        assert got[qid].final_answer == final and got[qid].n_attempts == len(v)


def test_nearest_cards(spark, sf001, logs):
    import math
    q, a = logs
    cards = sorted({p for c in a.context.dropna() for p in c.split("\n\n---\n\n") if p})
    n = len(cards)
    tf = [dict(pd.Series(re.findall("[a-z0-9]+", c.lower())).value_counts()) if re.findall("[a-z0-9]+", c.lower())
          else {} for c in cards]
    df = {}
    for t in tf:
        for term in t:
            df[term] = df.get(term, 0) + 1
    idf = {t: math.log((n + 1) / (d + 1)) for t, d in df.items()}

    def vec(counts):
        w = {t: c * idf[t] for t, c in counts.items() if t in idf}
        norm = math.sqrt(sum(v * v for v in w.values()))
        return {t: v / norm for t, v in w.items()} if norm > 0 else {t: 0.0 for t in w}

    cvecs = [vec(t) for t in tf]
    got = {}
    for r in ret.nearest_cards(spark.read.parquet(os.path.join(sf001, "chat_questions.parquet")),
                               spark.read.parquet(os.path.join(sf001, "chat_answers.parquet"))).collect():
        got.setdefault(r.question, []).append((r.rank, r.card, r.score))
    questions = {s.strip().lower() for s in q.question.dropna()} - {""}
    assert set(got) == questions
    for text in sorted(questions)[:40]:
        terms = re.findall("[a-z0-9]+", text)
        qv = vec(dict(pd.Series(terms).value_counts())) if terms else {}
        scores = sorted(((-round(sum(v * cv.get(t, 0.0) for t, v in qv.items()), 12), c)
                         for c, cv in zip(cards, cvecs)))[:3]
        assert [c for _, c in scores] == [c for _, c, _ in sorted(got[text])]
