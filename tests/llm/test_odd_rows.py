"""Every text operator on null, empty, repeated and very long texts, and on clashing columns."""

from __future__ import annotations

import pytest

import corpus_pipeline
from basketry.llm import (bpe, decontaminate, language, line_dedup, passage_dedup, repetition, secret_scan,
                          sharding, simhash, url_filter)

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, id string, kept string, "
          "fingerprint int, shard string, key string, word string")
LONG = "alpha beta gamma delta " * 20_000
ROWS = [
    (1, None, "en", "a", None), (2, "", None, None, 0), (3, " \n\t ", "en", "a", 4), (4, LONG, "en", "a", len(LONG)),
    (5, "same text here. " * 9, "en", "b", 1), (5, "same text here. " * 9, "en", "b", 1),
    (6, "same text here. " * 9, "de", "a", 1), (None, "no id but words", "en", None, 15), (7, "x" * 50_000, "de", "c", 1),
    (8, "日本語のテキスト。", None, "c", 9),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "x", "y", 3, "z", None, "w") for r in ROWS], SCHEMA)


def _leaks(docs):
    return decontaminate.contaminated(docs, docs.sparkSession.createDataFrame(
        [(1, None), (2, ""), (3, "never seen words at all. Nor these.")], "item_id int, text string"))


def _urls(docs):
    urls = docs.withColumnRenamed("text", "url")
    model = url_filter.train_url_model(urls.selectExpr("url", "cast(null as int) unwanted"))
    return url_filter.url_verdicts(urls, [], model, id_col="doc_id")


def _language(docs):
    return language.identify_languages(docs, language.train_language_model(docs))


PER_ROW = {
    "repetition": repetition.repetition_rules, "secrets": secret_scan.secret_findings, "tokens": bpe.bpe_round_trip,
    "boilerplate": line_dedup.without_boilerplate, "language": _language, "shards": sharding.interleaved_shards,
    "urls": _urls, "near-duplicates": simhash.near_duplicates,
}
OTHERS = {"leaks": _leaks, "passages": passage_dedup.repeated_passages, "unrepetitive": repetition.keep_unrepetitive,
          "one of each": simhash.keep_one_of_each}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_result_per_row(docs, name):
    found = PER_ROW[name](docs).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r[0]) for r in ROWS)


@pytest.mark.parametrize("name", [*PER_ROW, *OTHERS])
def test_empty_table(docs, name):
    assert (PER_ROW | OTHERS)[name](docs.limit(0)).collect() == []


@pytest.mark.parametrize("name", OTHERS)
def test_odd_rows_do_not_break(docs, name):
    OTHERS[name](docs).collect()


def test_boilerplate_of_its_own_result(docs):
    once = line_dedup.without_boilerplate(docs)
    assert line_dedup.without_boilerplate(once).columns == once.columns


def test_stages_keep_the_columns(spark, docs, tmp_path):
    spark.createDataFrame([(1, "nothing of this kind")], "item_id int, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for rows in (docs, docs.limit(0), docs.drop("n_chars").withColumnRenamed("word", "removed_lines")):
            assert stage(spark, rows, str(tmp_path)).schema.simpleString() == rows.schema.simpleString()
