"""Prepare a text corpus for training: filter, deduplicate, decontaminate, tokenise.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the
last return the columns of ``docs``, so stages can be left out or run alone.

Null and empty texts have too few words and go in the first stage.  Of rows that repeat an id
one stays at most, from the near-duplicate stage on; rows without an id are only filtered by
their text.  An empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import bpe, decontaminate, line_dedup, repetition, simhash
from basketry.session import shared_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with enough words and little repeated text."""
    return repetition.keep_unrepetitive(docs)


def boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that many sources share."""
    cleaned = line_dedup.without_boilerplate(docs, count_col="lines that went")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests of each document that is left."""
    return bpe.bpe_round_trip(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", boilerplate_lines),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``<data_dir>/documents.parquet``.

    What a stage returns is written to a new folder below the shared one and read
    again, so a lost executor costs part of one stage at most.
    """
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
