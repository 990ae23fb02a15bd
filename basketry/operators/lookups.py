"""Segment records by id, and the prompts of questions that are answered from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import normalize_text
from basketry.operators import answers as ans
from basketry.operators.retrieval import nearest_cards

SEG = "segment_id"
# What the record of an unknown segment says, by kind of record.
NOT_FOUND = {
    "Profile": "Segment %s not found",
    "Recommendations": "Recommendations for segment %s not found",
    "Uplift": "Uplift data for segment %s not found",
}


def segment_records(profiles: DataFrame, recommendations: DataFrame, uplift: DataFrame) -> DataFrame:
    """(segment_id, card_kind, record): every row of the three reports as one JSON text.

    Each report has one row per segment with its ``segment_id``.
    """
    reports = {"Profile": profiles, "Recommendations": recommendations, "Uplift": uplift}
    return reduce(DataFrame.unionByName, [
        report.select(F.col(SEG).cast("int").alias(SEG), F.lit(kind).alias("card_kind"),
                      F.to_json(F.struct(*report.columns), {"ignoreNullFields": "false"}).alias("record"))
        for kind, report in reports.items()])


def with_records(wanted: DataFrame, records: DataFrame) -> DataFrame:
    """Adds ``record`` to rows with a segment_id and card_kind; an unknown segment gets an error record."""
    texts = F.create_map(*[F.lit(text) for item in NOT_FOUND.items() for text in item])
    message = F.replace(texts[F.col("card_kind")], F.lit("%s"), F.col(SEG).cast("string"))
    return (wanted.join(records, [SEG, "card_kind"], "left")
            .withColumn("record", F.coalesce("record", F.to_json(F.struct(message.alias("error"))))))


def answer_batch(questions: DataFrame, answers: DataFrame, records: DataFrame) -> DataFrame:
    """Route every question, fetch its context, build its prompt and select its logged answer.

    Questions about a numbered segment get that segment's record, all others their
    nearest cards.  The prompt starts with the session's earlier turns.
    """
    text = questions.select("question_id", "question", normalize_text(F.col("question")).alias("normalized"),
                            ans.card_kind(F.col("question")).alias("card_kind"))
    routed = ans.question_routing(questions).join(text, "question_id")
    lookup = (F.col("route") == "lookup") & F.col(SEG).isNotNull()
    found = with_records(routed.where(lookup), records).withColumn(
        "context", F.concat(F.lit("# "), F.col("card_kind"), F.lit("\n\n"), F.col("record"))).drop("record")
    cards = (nearest_cards(questions, answers).groupBy(F.col("question").alias("normalized"))
             .agg(F.array_sort(F.collect_list(F.struct("rank", "card")))["card"].alias("cards"))
             .select("normalized", F.array_join("cards", ans.CONTEXT_SEPARATOR).alias("context")))
    searched = (routed.where(~lookup).join(cards, "normalized", "left")
                .withColumn("card_kind", F.lit(None).cast("string"))
                .withColumn("context", F.coalesce("context", F.lit(""))))
    final = ans.final_answer_select(questions, answers)
    history = ans.conversation_history_block(questions, final)
    prompt = F.concat("history", ans.prompt_text(F.col("context"), F.coalesce("question", F.lit(""))))
    return (found.unionByName(searched).join(history, "question_id").join(final, "question_id")
            .select("question_id", "route", "needs_model", SEG, "card_kind", "context", prompt.alias("prompt"),
                    "n_attempts", "final_answer", "refused"))
