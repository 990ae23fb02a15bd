"""Lookup questions get their segment's record, others the nearest cards.  All texts are made up for the test."""

from __future__ import annotations

import json

from basketry.operators.lookups import answer_batch, segment_records


def test_each_question_gets_its_context_and_prompt(spark):
    profiles = spark.createDataFrame([(4, 10, None)], "segment_id int, size bigint, narrative string")
    uplift = spark.createDataFrame([(4, 1.5)], "segment_id int, pct double")
    recommendations = spark.createDataFrame([], "segment_id int, lift double")
    records = segment_records(profiles, recommendations, uplift)
    questions = spark.createDataFrame(
        [(1, 7, 1, "How big is segment 4?"), (2, 7, 2, "Which products to recommend to segment 4?"),
         (3, 7, 3, "Uplift of segment 9"), (4, 8, 1, "Who loves apples"), (5, 8, 2, None)],
        "question_id bigint, session_id bigint, turn int, question string")
    answers = spark.createDataFrame(
        [(1, 1, "apples one\n\n---\n\npears two", "It has 1 pear"), (1, 2, "pears 10", "It has 10")],
        "question_id bigint, attempt int, context string, answer string")
    rows = {r["question_id"]: r for r in answer_batch(questions, answers, records).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    found = {k: json.loads(rows[k]["context"].partition("\n\n")[2]) for k in (1, 2, 3)}
    assert found == {1: {"segment_id": 4, "size": 10, "narrative": None},
                     2: {"error": "Recommendations for segment 4 not found"},
                     3: {"error": "Uplift data for segment 9 not found"}}
    assert rows[4]["context"].split("\n\n---\n\n") == ["apples one", "pears 10", "pears two"]
    assert rows[1]["final_answer"] == "It has 10" and rows[1]["prompt"].startswith("Context:\n# Profile\n\n{")
    assert rows[2]["prompt"].startswith("Prior conversation:\nQ: How big is segment 4?\nA: It has 10\n\nContext:\n")
