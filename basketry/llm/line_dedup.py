"""Removal of boilerplate lines, told by the number of sites that carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import checkpointed


def line_key(line: Column) -> Column:
    """Digest of a line without outer blanks, in lower case."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(" \t\r"))))


def _counts(line: Column, min_chars: int) -> Column:
    """Whether the line has a word or ``min_chars`` characters; a lone bracket is part of a text's form."""
    return (F.length(F.btrim(line, F.lit(" \t\r"))) >= min_chars) | line.rlike(r"[\p{L}\p{N}]")


def boilerplate_lines(docs: DataFrame, id_col: str, text_col: str, site_col: str, min_sites: int = 10,
                      min_chars: int = 20, sketch_bits: int = 10) -> DataFrame:
    """(key, first) of lines found on ``min_sites`` sites or more; ``first`` is the smallest id with the line.

    Each line has a HyperLogLog sketch of its sites, merged from those of the
    tasks.  Where the estimate is within three standard errors of the limit the
    sites are counted exactly.
    """
    lines = (docs.select(F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"),
                         F.explode(F.split(text_col, "\n")).alias("line"))
             .where(_counts(F.col("line"), min_chars))
             .select("id", "site", line_key(F.col("line")).alias("key")))
    margin = 3 * 1.04 / 2 ** (sketch_bits / 2) * min_sites + 0.5
    spread = checkpointed(lines.groupBy("key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(sketch_bits))).alias("sites"),
        F.min("id").alias("first")).where(F.col("sites") >= min_sites - margin))
    unsure = spread.where(F.col("sites") <= min_sites + margin).select("key")
    counted = (lines.select("key", "site").distinct().join(unsure, "key")
               .groupBy("key").agg(F.count("site").alias("exact")))
    # written, so that Spark can split later joins where one line is very common
    return checkpointed(spread.join(counted, "key", "left")
                        .where(F.coalesce("exact", "sites") >= min_sites).select("key", "first"))


def without_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        site_col: str = "source", min_sites: int = 10, min_chars: int = 20,
                        count_col: str = "removed_lines") -> DataFrame:
    """``docs`` with boilerplate lines taken out of the text, and their number in ``count_col``.

    A line is boilerplate if ``min_sites`` different sites carry it, whatever its length,
    case and outer blanks.  Only lines without a word and under ``min_chars`` characters, such as
    a lone bracket, always stay.  The document with the smallest id keeps the line, so no
    line is lost from the corpus.

    All rows and columns stay, but for one named ``count_col``, and texts without such lines are unchanged.
    Rows with a null id or text stay as they are; a null site counts as none.  Rows
    that repeat an id are taken as parts of one document.
    """
    found = boilerplate_lines(docs, id_col, text_col, site_col, min_sites, min_chars)
    carried = (docs.select(F.col(id_col).alias("own id"), F.explode(F.split(text_col, "\n")).alias("line"))
               .where(_counts(F.col("line"), min_chars))
               .select("own id", line_key(F.col("line")).alias("key")))
    drop = (carried.join(found, "key").where(F.col("own id") != F.col("first"))
            .groupBy("own id").agg(F.collect_set("key").alias("drop keys")))
    lines = F.split(text_col, "\n")
    left = F.filter(lines, lambda line: ~(_counts(line, min_chars)
                                          & F.array_contains("drop keys", line_key(line))))
    joined = docs.join(drop, docs[id_col] == drop["own id"], "left")
    changed = joined.withColumn("left lines", F.when(F.col("drop keys").isNotNull(), left))
    return changed.select(
        *(F.coalesce(F.array_join("left lines", "\n"), docs[c]).alias(c) if c == text_col else docs[c]
          for c in docs.columns if c != count_col),
        F.coalesce(F.array_size(lines) - F.array_size("left lines"), F.lit(0)).alias(count_col))
