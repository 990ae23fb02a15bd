"""Repeated passages across documents, found by the digests of their sentences and lines."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.texts import bounded, id_and_text, id_type
from basketry.session import checkpointed

UNIT = re.compile(r"[^.!?。！？\n]+")
WORD = re.compile(r"\w+")
NAMES = ["id", "unit", "start", "end", "words", "again", "digest"]
#: Sentences of more words are cut, so that a copy which begins or ends inside one is seen too.
LONG_SENTENCE, LEAST_PIECE = 12, 3


def _units(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """(start, end, words in lower case) of every sentence or line, long ones in pieces.

    A long one is cut about every six words, after words told by their hash, so equal stretches
    soon have the same cuts whatever stands before them.
    """
    for sentence in UNIT.finditer(text):
        words = WORD.findall(sentence[0].lower())
        if len(words) <= LONG_SENTENCE:
            if words:
                yield *sentence.span(), words
            continue
        start, held = sentence.start(), []
        for m in WORD.finditer(text, *sentence.span()):
            word = m[0].lower()
            held.append(word)
            if len(held) >= LEAST_PIECE and crc32(word.encode("utf-8", "replace")) % 4 == 0:
                yield start, m.end(), held
                start, held = m.end(), []
        if held:
            yield start, sentence.end(), held


def text_units(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every unit of the texts: its number, span, word count and digest, and whether its text had it before.

    The digest is over the words in lower case, so white space, punctuation and
    case don't tell units apart.  It has 64 bits: two units may share one by chance, but not the
    several in a row that make a passage.  Spans are code points of the text as it stands.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch):
                rows = []
                for row, text in enumerate(part.column("text").to_pylist()):
                    seen = set()
                    for number, (start, end, words) in enumerate(_units(text or "")):
                        digest = xxhash.xxh3_64_intdigest(" ".join(words).encode("utf-8", "replace")) - 2**63
                        rows.append((row, number, start, end, len(words), digest in seen, digest))
                        seen.add(digest)
                row, *rest = zip(*rows, strict=True) if rows else [[] for _ in NAMES]
                ids = part.column("id").take(pa.array(row, pa.int64()))
                kinds = [pa.int32()] * 4 + [pa.bool_(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(c, k) for c, k in zip(rest, kinds, strict=True))], NAMES)

    return id_and_text(docs, id_col, text_col).where("id is not null").mapInArrow(
        run, f"id {id_type(docs, id_col)}, unit int, start int, end int, words int, again boolean, digest bigint")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 25) -> DataFrame:
    """Spans to remove so that each passage stays only where it occurs first.

    Sentences and lines are compared over all documents, long sentences in pieces; the
    occurrence with the smallest id, then the smallest offset, is the one to keep.
    Neighbouring units to remove form one passage, and passages under ``min_words`` words
    are left alone.  Only whole units count: the first and last words of a copy may stay if it
    begins or ends inside a unit.

    Returns per passage the id, ``start`` and ``end`` in code points of the original
    text, ``n_words``, and ``first_id``, the document that keeps its longest
    unit.  Rows without an id, and null or empty texts, have no passages; a row
    that repeats another's id and text counts once.
    """
    units = text_units(docs, id_col, text_col)
    # written first, so that Spark can split the join where one unit is very common
    first = checkpointed(units.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                         .where("n > 1").drop("n"))
    later = units.join(first, "digest").where(F.col("again") | (F.col("id") != F.col("first")))
    run = F.col("unit") - F.dense_rank().over(Window.partitionBy("id").orderBy("unit"))
    copies = F.count("*") / (F.max("unit") - F.min("unit") + 1)
    return (later.withColumn("run", run).groupBy("id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.sum("words") / copies).cast("long").alias("n_words"),
                 F.max_by("first", F.struct("words", -F.col("start"))).alias("first_id"))
            .where(F.col("n_words") >= min_words)
            .select(F.col("id").alias(id_col), "start", "end", "n_words", "first_id"))


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the spans of :func:`repeated_passages` cut out of their texts.

    All rows and columns stay; ``passages`` keeps the original offsets of what is gone.
    """
    spans = passages.groupBy(F.col(id_col).alias("own id")).agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("own spans"))
    text, none = docs[text_col], F.array().cast("array<struct<start:int,end:int>>")
    kept = F.aggregate(
        F.coalesce("own spans", none), F.struct(F.lit("").alias("left"), F.lit(0).alias("at")),
        lambda done, span: F.struct(F.concat(done["left"], F.substr(text, done["at"] + 1, span["start"] - done["at"]))
                                    .alias("left"), span["end"].alias("at")),
        lambda done: F.concat(done["left"], F.substr(text, done["at"] + 1)))
    joined = docs.join(spans, docs[id_col] == F.col("own id"), "left")
    return joined.select(*(kept.alias(c) if c == text_col else docs[c] for c in docs.columns))
