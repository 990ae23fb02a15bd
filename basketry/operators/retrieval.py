"""Term-weighted vectors of segment cards and nearest cards for questions.

Cards are the pieces of the contexts the assistant was given.  A text's terms
are its maximal runs of ASCII letters and digits after lower-casing; weights
are tf x ln((N + 1) / (df + 1)), L2-normalised per text.  Texts get short ids
first, and only those are shuffled; the texts are attached to the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.text import normalize_text
from basketry.operators.answers import CONTEXT_SEPARATOR
from basketry.session import checkpointed

TERM_PATTERN = "[a-z0-9]+"
TOP_CARDS = 3
#: Sums of weights may differ by less when they are added in another order.
ROUNDING = 1e-9
#: Cards and questions that one task compares.
BLOCK_CARDS = 50_000
BLOCK_QUESTIONS = 50_000


def numbered(texts: DataFrame, text_col: str) -> DataFrame:
    """The distinct non-empty texts with an ``id`` each, ascending in binary text order.

    They are written once, so that every later use sees the same ids.
    """
    kept = texts.select(text_col).where(F.col(text_col) != "").distinct()
    return checkpointed(kept.orderBy(text_col).withColumn("id", F.monotonically_increasing_id()))


def context_cards(answers: DataFrame) -> DataFrame:
    """The distinct card texts found in answer contexts, numbered."""
    pieces = F.split(F.col("context"), CONTEXT_SEPARATOR.replace("-", "\\-"), -1)
    return numbered(answers.select("context").distinct().select(F.explode(pieces).alias("card")), "card")


def term_counts(texts: DataFrame, text_col: str) -> DataFrame:
    """(id, term, tf) for every term occurring in a numbered text."""
    terms = F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(TERM_PATTERN), 0)
    return (texts.select("id", F.explode(terms).alias("term"))
            .groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf")))


def _weights(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """(id, term, weight): counts times idf, of unit length per id or all 0."""
    weighted = counts.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("id")))
    return weighted.select("id", "term", F.when(norm > 0, F.col("w") / norm).otherwise(F.lit(0.0)).alias("weight"))


def card_vectors(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id, term, weight) rows and the (term, idf) table of numbered cards."""
    n_cards = cards.count()
    tf = term_counts(cards, "card")
    idf = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).select(
        "term", F.log((F.lit(n_cards) + 1.0) / (F.col("df") + 1.0)).alias("idf"))
    return _weights(tf, idf), idf


def card_text_vectors(answers: DataFrame) -> DataFrame:
    """Weighted term vector of every card seen in logged contexts."""
    cards = context_cards(answers)
    return card_vectors(cards)[0].join(cards, "id").select("card", "term", "weight")


def promising_terms(sought: DataFrame, offered: DataFrame, k: int) -> DataFrame:
    """Which terms of a question can lead to its ``k`` best cards.

    A term adds at most its weight times its largest weight in a card, and ``k`` cards reach at
    least what one term adds to the ``k``-th of its cards.  Terms that together stay below that are
    not ``leading``: a card that shares only those can't be among the best.

    Returns (id, term, weight) with ``leading``, ``floor`` (the score that ``k`` cards reach) and
    ``rest`` (what the terms that don't lead add at most).
    """
    best = Window.partitionBy("term").orderBy(F.desc("card_weight"))
    limits = (offered.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
              .groupBy("term").agg(F.max("card_weight").alias("most"),
                                   F.max(F.when(F.col("place") == k, F.col("card_weight"))).alias("kth")))
    whole = Window.partitionBy("id")
    upward = whole.orderBy("bound", "term").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bounded = (sought.join(limits, "term").withColumn("bound", F.col("weight") * F.col("most"))
               .withColumn("floor", F.coalesce(F.max(F.col("weight") * F.col("kth")).over(whole), F.lit(0.0)))
               .withColumn("below", F.sum("bound").over(upward))
               .withColumn("leading", F.col("below") >= F.col("floor") - ROUNDING))
    rest = F.coalesce(F.max(F.when(~F.col("leading"), F.col("below"))).over(whole), F.lit(0.0))
    return bounded.select("id", "term", "weight", "leading", "floor", rest.alias("rest"))


def _best_of_block(asked: pa.Table, offered: pa.Table, k: int) -> pa.Table:
    """(id, card_id, score) of the ``k`` best cards of a block for each question of another.

    One question is scored at a time, by adding up its terms over the cards that hold them.
    """
    terms = pc.unique(offered["term"])
    term = pc.index_in(offered["term"], value_set=terms).to_numpy()
    order = np.argsort(term, kind="stable")
    ends = np.searchsorted(term[order], np.arange(len(terms) + 1))
    card_ids, card = np.unique(offered["card_id"].to_numpy(), return_inverse=True)
    card, card_weight = card[order], offered["card_weight"].to_numpy()[order]

    asked = asked.filter(pc.is_in(asked["term"], value_set=terms)).sort_by([("id", "ascending"), ("term", "ascending")])
    sought = pc.index_in(asked["term"], value_set=terms).to_numpy()
    weight, floor = asked["weight"].to_numpy(), asked["floor"].to_numpy()
    ids, starts = np.unique(asked["id"].to_numpy(), return_index=True)
    starts = np.append(starts, len(weight))
    found = [(np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0))]
    for question, start, end in zip(ids, starts[:-1], starts[1:], strict=True):
        scores = np.zeros(len(card_ids))
        for row in range(start, end):
            held = slice(ends[sought[row]], ends[sought[row] + 1])
            scores[card[held]] += weight[row] * card_weight[held]
        near = np.flatnonzero((scores > 0) & (scores >= floor[start] - ROUNDING))
        rounded = np.round(scores[near], 12)
        if len(near) > k:
            reached = rounded >= np.partition(rounded, -k)[-k]
            near, rounded = near[reached], rounded[reached]
        near = near[np.argsort(-rounded, kind="stable")[:k]]
        found.append((np.full(len(near), question), card_ids[near], scores[near]))
    return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], ["id", "card_id", "score"])


def best_by_block(terms: DataFrame, offered: DataFrame, k: int) -> DataFrame:
    """(id, card_id, score): the ``k`` best cards of every block of cards for each question.

    Every block of questions meets every block of cards in a task, which returns only the best.
    Each side is sent once per block of the other, so large blocks keep down what is shuffled.
    """
    def block(key: str, count: int) -> F.Column:
        return F.pmod(F.xxhash64(key), F.lit(count))

    def every(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))

    n_cards = -(-offered.select("card_id").distinct().count() // BLOCK_CARDS) or 1
    n_asked = -(-terms.select("id").distinct().count() // BLOCK_QUESTIONS) or 1
    cards = offered.select("card_id", "term", "card_weight", block("card_id", n_cards).alias("card_block"),
                           every(n_asked).alias("question_block"))
    asked = terms.select("id", "term", "weight", "floor", block("id", n_asked).alias("question_block"),
                         every(n_cards).alias("card_block"))
    pair = ["card_block", "question_block"]
    return asked.groupBy(*pair).cogroup(cards.groupBy(*pair)).applyInArrow(
        lambda left, right: _best_of_block(left, right, k), "id bigint, card_id bigint, score double")


def nearest_cards(questions: DataFrame, answers: DataFrame, k: int = TOP_CARDS) -> DataFrame:
    """For each distinct normalised question, the ``k`` most similar cards.

    Only terms that questions hold are compared, block by block (see :func:`best_by_block`), and
    only cards that reach a question's floor (see :func:`promising_terms`) are ranked.  Ties go to
    the card first in binary text order.  Cards without a common term score 0,
    so the ``k`` first cards are candidates of every question.
    """
    cards = context_cards(answers)
    vectors, idf = card_vectors(cards)
    asked = numbered(questions.select(normalize_text(F.col("question")).alias("question")), "question")
    sought = checkpointed(_weights(term_counts(asked, "question"), idf).where("weight > 0"))
    offered = checkpointed(vectors.where("weight > 0").join(sought.select("term").distinct(), "term", "left_semi")
                           .select(F.col("id").alias("card_id"), "term", F.col("weight").alias("card_weight")))
    best = best_by_block(checkpointed(promising_terms(sought, offered, k)), offered, k)
    first = [row["id"] for row in cards.orderBy("id").limit(k).collect()]
    fillers = asked.select("id", F.explode(F.lit(first).cast("array<bigint>")).alias("card_id"),
                           F.lit(0.0).alias("score"))
    order = Window.partitionBy("id").orderBy(F.round("score", 12).desc(), "card_id")
    ranked = (best.unionByName(fillers).groupBy("id", "card_id").agg(F.sum("score").alias("score"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    return (ranked.join(asked, "id").join(cards.toDF("card", "card_id"), "card_id")
            .select("question", "rank", "card", "score", (F.lit(1.0) - F.col("score")).alias("distance")))


def score_to_distance(score: F.Column) -> F.Column:
    """A similarity in [0, 1] as the distance 1 - s; other values pass through."""
    return F.when(score.between(0.0, 1.0), F.lit(1.0) - score).otherwise(score)
