"""Exact duplicates against plain comparison of whole texts."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from basketry.llm import chunk_dedup

LOWER = str.maketrans(chunk_dedup.UPPER, chunk_dedup.UPPER.lower())
SCHEMA = "doc_id bigint, text string, recipe string, part int, count int, keep_id string"


def _texts() -> list:
    rng = random.Random(3)
    long = " ".join(rng.choice(["alpha", "beta.", "Gamma", "delta\n", "née."]) for _ in range(9000))
    return [None, "", long, long.upper(), long.lower(), long + ".", long[1:], "É", "é", "x" * 30_000, "X" * 30_000,
            "x" * 30_001, "日本語。\n" * 4000, "日本語。\n" * 4000, *["a common text"] * 40]


@pytest.fixture(scope="module")
def rows():
    return [(k, text) for k, text in enumerate(_texts())] + [(None, "É"), (None, "alone"), (None, "alone"), (7, "É")]


def test_same_as_comparing_whole_texts(spark, rows):
    docs = spark.createDataFrame([(*r, "r", 1, 2, "k") for r in rows], SCHEMA)
    plain = [(i, (t or "").translate(LOWER)) for i, t in rows]
    groups = {}
    for i, text in plain:
        groups.setdefault(text, []).append(i)
    found = chunk_dedup.exact_duplicates(docs).collect()
    expected = []
    for text, ids in groups.items():
        largest = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        first = ids.index(largest)
        expected += [(i, largest, len(ids), k == first, digest) for k, i in enumerate(ids)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert chunk_dedup.exact_duplicates(docs.limit(0)).collect() == []


def test_chunks_give_the_text_again_and_survive_an_insertion(spark):
    rng = random.Random(8)
    text = " ".join(rng.choice(["one", "two.", "three", "four.", "five\n", "six"]) for _ in range(20_000))
    both = spark.createDataFrame([(text,), ("A new start. " + text,)], "text string")
    one, other = (r[0] for r in both.select(chunk_dedup.chunks(F.col("text"))).collect())
    assert "".join(one) == text and "".join(other) == "A new start. " + text
    assert max(map(len, one)) <= 8192 and min(map(len, one[:-1])) >= 512
    assert len(set(one) - set(other)) < len(one) / 4


def test_a_shared_identifier_is_an_error(spark):
    store = spark.createDataFrame([(b"1", "one text"), (b"1", "another"), (b"2", "third")],
                                  "chunk_id binary, chunk string")
    with pytest.raises(ValueError, match="31"):
        chunk_dedup.verify_ids(store)
    chunk_dedup.verify_ids(store.where("chunk != 'another'"))
