"""Exact duplicates, told by ordered lists of content-defined chunks.

Texts are cut where their content says so, so equal passages give equal chunks
wherever they stand.  A chunk's text is moved once, to check its identifier;
documents are then compared by their lists of identifiers alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import checkpointed

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Parts that the rows of one text are dealt to, so that no task gets all copies of a common text.
SPREAD = 1024


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, UPPER.lower())


def chunks(text: Column, least: int = 512, most: int = 8192) -> Column:
    """The text in pieces of ``least`` to ``most`` characters; joined, they give the text again.

    A piece ends at the first line break or sentence end after a vowel, once it is long
    enough.  After an inserted or removed passage, the cuts soon fall as before.
    """
    cut = rf"(?s).{{{least - 2},{most - 2}}}?[aeiou][.!?\n]|.{{1,{most}}}"
    return F.regexp_extract_all(text, F.lit(cut), F.lit(0))


def chunk_id(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk, 256))


def chunk_store(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every different chunk of the texts once: ``chunk_id`` and ``chunk``."""
    pieces = docs.select(F.explode(chunks(normalised(F.col(text_col)))).alias("chunk"))
    return pieces.select(chunk_id(F.col("chunk")).alias("chunk_id"), "chunk").distinct()


def verify_ids(store: DataFrame) -> None:
    """Fail if two different chunks share an identifier, rather than take two texts for one."""
    shared = store.groupBy("chunk_id").count().where("count > 1").limit(1).collect()
    if shared:
        raise ValueError(f"different chunks share the identifier {bytes(shared[0]['chunk_id']).hex()}")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tell for every document which of the documents with the same text stays.

    Texts are the same if they only differ in the case of A-Z; the row with the
    largest id stays.  Returns the id, ``keep_id`` (the id of the row that stays),
    ``group_size`` (rows with this text), ``kept`` and ``text_sha256`` of the
    normalised text.

    One row per input row.  Null texts count as empty.  Of rows that also share the id,
    one stays; a row without an id stays only if no row of its text has one.
    """
    verify_ids(chunk_store(docs, text_col))
    text = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), F.transform(chunks(text), chunk_id).alias("recipe"),
                       F.unhex(F.sha2(text, 256)).alias("sha256"))
    # copies of a row are counted, not moved one by one
    rows = checkpointed(rows.groupBy("id", "recipe", "sha256").count()
                        .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(SPREAD))))
    whole = Window.partitionBy("recipe")
    groups = (rows.groupBy("recipe", "part").agg(F.max("id").alias("largest"), F.sum("count").alias("size"))
              .select("recipe", "part", F.max("largest").over(whole).alias("keep_id"),
                      F.sum("size").over(whole).alias("group_size")))
    copy = F.explode(F.sequence(F.lit(1), F.col("count")))
    return (rows.join(groups, ["recipe", "part"]).withColumn("copy", copy)
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    F.lower(F.hex("sha256")).alias("text_sha256")))
