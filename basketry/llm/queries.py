"""Text-corpus jobs over ``<data_dir>/documents.parquet``, ``pages.parquet`` and ``benchmark.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (bpe, chunk_dedup, decontaminate, language, line_dedup, passage_dedup, repetition,
                          secret_scan, sharding, simhash, url_filter)

#: Which hosts and paths are settled by hand.
URL_RULES = [
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the quality rules."""
    return repetition.repetition_rules(_table(spark, data_dir, "documents"))


def text_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, written out or encoded, with their places."""
    return secret_scan.secret_findings(_table(spark, data_dir, "documents"))


def text_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return line_dedup.without_boilerplate(_table(spark, data_dir, "documents"))


def _held_out(id_col: str) -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def text_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = language.train_language_model(docs.where(~_held_out("doc_id")))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", _held_out("doc_id").alias("held_out"), "lang_pred", "score")


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    return bpe.bpe_round_trip(_table(spark, data_dir, "documents"))


def text_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that stand in an earlier document or earlier in the same one."""
    return passage_dedup.repeated_passages(_table(spark, data_dir, "documents"))


def text_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, with the mixture of sources the same in all 24 shards."""
    return sharding.interleaved_shards(_table(spark, data_dir, "documents"))


def text_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that copy or rephrase a benchmark item, with the item."""
    return decontaminate.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page's URL, by rule or else by a model of what the rules decide."""
    pages = _table(spark, data_dir, "pages")
    model = url_filter.train_url_model(url_filter.labelled_by_rules(pages, URL_RULES))
    return url_filter.url_verdicts(pages, URL_RULES, model)


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def text_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of those with the same text stays."""
    return chunk_dedup.exact_duplicates(_table(spark, data_dir, "documents"))
