"""Batch checks over logged analyst questions and answers.

The assistant answers questions about segments from retrieved segment cards.
These operators audit its logs at any volume: how each question is routed,
which numbers each answer cites and whether its context backs them, which
answer a question finally got, and how evaluation runs score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.numbers import number_tokens, number_values, unsupported_numbers
from basketry.functions.text import WHITESPACE_CLASS, normalize_text

# Words that make a question a candidate for a structured lookup.
LOOKUP_KEYWORDS = ["uplift", "incremental", "promo", "recommend", "product", "target", "profile",
                   "metric", "size", "household"]
# Words that pick the uplift record, then the recommendations record.
UPLIFT_KEYWORDS = ["uplift", "incremental", "promo"]
RECOMMENDATION_KEYWORDS = ["recommend", "product", "target"]
# Phrases of open search questions that need no routing model.
SEARCH_PHRASES = ["who are", "what are", "which segment"]

REFUSAL_TEXT = ("I do not have enough grounded data in the retrieved segment context to answer "
                "that question with validated numbers.")
CONTEXT_SEPARATOR = "\n\n---\n\n"

SEGMENT_PATTERN = r"(?i)segment" + WHITESPACE_CLASS + r"+([0-9]+)"
WHOLE_NUMBER_PATTERN = r"\b([0-9]+)\b"


def _contains_any(text: F.Column, words: list[str]) -> F.Column:
    return F.coalesce(F.exists(F.array(*[F.lit(w) for w in words]), lambda w: F.instr(text, w) > 0),
                      F.lit(False))


def _first_int(text: F.Column, pattern: str) -> F.Column:
    digits = F.regexp_extract(text, pattern, 1)
    return F.when(digits != "", digits.try_cast("int"))


def question_segment_id(questions: DataFrame) -> DataFrame:
    """The segment number a question names ('segment 4'), or NULL."""
    return questions.select("question_id", _first_int(F.col("question"), SEGMENT_PATTERN)
                            .alias("segment_id"))


def question_routing(questions: DataFrame) -> DataFrame:
    """Route each question to a structured lookup or a text search.

    lookup when it names a segment, or when it holds a keyword and a whole
    number; needs_model flags keyword questions without any number that are
    not plain 'who/what are, which segment' searches.
    """
    q = F.lower(F.col("question"))
    explicit = _first_int(F.col("question"), SEGMENT_PATTERN)
    number = _first_int(F.col("question"), WHOLE_NUMBER_PATTERN)
    has_number = F.regexp_extract(F.col("question"), WHOLE_NUMBER_PATTERN, 1) != ""
    keyword = _contains_any(q, LOOKUP_KEYWORDS)
    lookup = F.coalesce(explicit.isNotNull() | (keyword & has_number), F.lit(False))
    needs_model = F.coalesce(explicit.isNull() & ~_contains_any(q, SEARCH_PHRASES) & keyword
                             & ~has_number, F.lit(False))
    return questions.select(
        "question_id",
        F.when(lookup, F.lit("lookup")).otherwise(F.lit("search")).alias("route"),
        needs_model.alias("needs_model"),
        F.when(explicit.isNotNull(), explicit).when(lookup, number).cast("int").alias("segment_id"))


def card_kind(question: F.Column) -> F.Column:
    """Which structured record a lookup attaches: Uplift, Recommendations or Profile."""
    q = F.lower(question)
    return (F.when(_contains_any(q, UPLIFT_KEYWORDS), F.lit("Uplift"))
            .when(_contains_any(q, RECOMMENDATION_KEYWORDS), F.lit("Recommendations"))
            .otherwise(F.lit("Profile")))


def lookup_card_kind(questions: DataFrame, known_segments: DataFrame,
                     names: DataFrame | None = None) -> DataFrame:
    """For lookup questions with a segment id: record kind, whether the segment
    exists (an unknown id yields an error record, not a missing row) and its
    name."""
    routed = question_routing(questions).where(
        (F.col("route") == "lookup") & F.col("segment_id").isNotNull())
    known = known_segments.select(F.col("segment_id").cast("int").alias("segment_id")).distinct() \
        .withColumn("known", F.lit(True))
    out = (routed.join(questions.select("question_id", "question"), "question_id")
           .join(F.broadcast(known), "segment_id", "left"))
    name = F.concat(F.lit("Segment "), F.col("segment_id").cast("string"))
    if names is not None:
        out = out.join(F.broadcast(names.select("segment_id", F.col("name").alias("_n"))), "segment_id", "left")
        name = F.coalesce(F.col("_n"), name)
    return out.select("question_id", "segment_id", card_kind(F.col("question")).alias("card_kind"),
                      F.coalesce(F.col("known"), F.lit(False)).alias("known"),
                      name.alias("segment_name"))


def distinct_attempts(answers: DataFrame) -> DataFrame:
    """One row per (question_id, attempt); repeated deliveries are identical."""
    return answers.dropDuplicates(["question_id", "attempt"])


def answer_numbers(answers: DataFrame) -> DataFrame:
    """The numbers each answer attempt cites, in order, repeats kept."""
    return distinct_attempts(answers).select("question_id", "attempt",
                                             number_tokens(F.col("answer")).alias("numbers"))


def with_verdicts(answers: DataFrame) -> DataFrame:
    """Adds numbers_found, unsupported and validated to answer rows."""
    ctx_values = number_values(F.col("context"))
    return (answers.withColumn("numbers_found", number_tokens(F.col("answer")))
            .withColumn("_ctx_values", ctx_values)
            .withColumn("unsupported", unsupported_numbers(F.col("numbers_found"), F.col("context"),
                                                           F.col("_ctx_values")))
            .withColumn("validated", F.size("unsupported") == 0)
            .drop("_ctx_values"))


def answer_verdicts(answers: DataFrame) -> DataFrame:
    """Per answer attempt: its numbers, those the context does not back, and
    whether it passes (no unsupported number; an answer without numbers passes)."""
    return with_verdicts(distinct_attempts(answers)).select(
        "question_id", "attempt", "numbers_found", "unsupported", "validated")


def number_support_check(answers: DataFrame) -> DataFrame:
    """One row per cited number of each attempt with whether its context backs it."""
    v = with_verdicts(distinct_attempts(answers))
    per = v.select("question_id", "attempt", "unsupported", F.posexplode("numbers_found").alias("p", "number"))
    # A number's support only depends on its text and the context, so the
    # unsupported list decides it.
    return per.select("question_id", "attempt", (F.col("p") + 1).cast("int").alias("position"),
                      "number", (~F.array_contains(F.col("unsupported"), F.col("number"))).alias("supported"))


def final_answer_select(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """The answer each question finally gets.

    Attempt 1 if it passes the number check, else attempt 2 if it exists and
    passes; otherwise the fixed refusal, keeping the last attempt's raw answer
    for debugging (a NULL or empty last answer is passed through instead).
    """
    v = with_verdicts(distinct_attempts(answers))
    per_q = v.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max(F.when(F.col("attempt") == 1, F.col("validated"))).alias("v1"),
        F.max(F.when(F.col("attempt") == 1, F.lit(True))).alias("has1"),
        F.max_by(F.col("answer"), F.when(F.col("attempt") == 1, F.lit(1))).alias("a1"),
        F.max(F.when(F.col("attempt") == 2, F.col("validated"))).alias("v2"),
        F.max(F.when(F.col("attempt") == 2, F.lit(True))).alias("has2"),
        F.max_by(F.col("answer"), F.when(F.col("attempt") == 2, F.lit(1))).alias("a2"),
        F.max_by(F.col("answer"), F.col("attempt")).alias("last"))
    a1_ok = F.coalesce(F.col("has1") & F.col("v1"), F.lit(False))
    a2_ok = F.coalesce(F.col("has2") & F.col("v2"), F.lit(False))
    last_blank = F.col("last").isNull() | (F.col("last") == "")
    refused = ~a1_ok & ~a2_ok & ~last_blank & F.col("n_attempts").isNotNull()
    final = (F.when(a1_ok, F.col("a1")).when(a2_ok, F.col("a2"))
             .when(refused, F.lit(REFUSAL_TEXT)).otherwise(F.col("last")))
    out = questions.select("question_id").join(per_q, "question_id", "left")
    return out.select(
        "question_id", F.coalesce(F.col("n_attempts"), F.lit(0)).cast("long").alias("n_attempts"),
        final.alias("final_answer"),
        F.coalesce(final == F.lit(REFUSAL_TEXT), F.lit(False)).alias("refused"),
        F.when(refused, F.col("last")).alias("debug_raw_answer"))


def repeated_question_reuse(questions: DataFrame) -> DataFrame:
    """Point every question at the earliest question with the same normalised
    text (outer white space removed, lower-cased), across sessions.

    The earliest question per text is found by an aggregation (min of
    (asked_at, question_id)) and joined back, so a very frequent question
    is combined map-side rather than sorted in one task.
    """
    norm = questions.select("question_id", "asked_at", normalize_text(F.col("question")).alias("normalized"))
    first = (norm.where(F.col("normalized").isNotNull())
             .groupBy("normalized").agg(F.min(F.struct("asked_at", "question_id")).alias("first"))
             .select("normalized", F.col("first.question_id").alias("source_question_id")))
    out = norm.join(first, "normalized", "left")
    src = F.coalesce(F.col("source_question_id"), F.col("question_id"))
    return out.select("question_id", "normalized", src.alias("source_question_id"),
                      (src != F.col("question_id")).alias("is_repeat"))


def prompt_text(context: F.Column, question: F.Column) -> F.Column:
    """The prompt that asks ``question`` about ``context``."""
    return F.concat(F.lit("Context:\n"), context, F.lit("\n\nQuestion: "), question,
                    F.lit("\n\nAnswer using only the context above."))


def prompt_context_build(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """The exact prompt each logged attempt was generated from."""
    a = distinct_attempts(answers).select("question_id", "attempt", "context")
    q = questions.select("question_id", "question")
    return a.join(q, "question_id").select(
        "question_id", "attempt", prompt_text(F.col("context"), F.col("question")).alias("prompt"))


def conversation_history_block(questions: DataFrame, final_answers: DataFrame,
                               turns_kept: int = 3) -> DataFrame:
    """For each question, the block of up to three earlier answered turns of its
    session that precedes the prompt.

    Qualifying turns (question and final answer both non-empty) are numbered
    within their session; each question then looks up the last three of them
    with a smaller turn by an equi-join on (session, number), so no turn list
    is ever gathered per session.
    """
    base = questions.select("question_id", "session_id", "turn", "question").join(
        final_answers.select("question_id", "final_answer"), "question_id", "left")
    ok = (F.col("question").isNotNull() & (F.col("question") != "")
          & F.col("final_answer").isNotNull() & (F.col("final_answer") != ""))
    base = base.withColumn("ok", ok)
    qualifying = (base.where("ok")
                  .withColumn("qi", F.row_number().over(
                      Window.partitionBy("session_id").orderBy("turn", "question_id")))
                  .select("session_id", "qi", "turn",
                          F.concat(F.lit("Q: "), F.col("question"), F.lit("\nA: "),
                                   F.col("final_answer")).alias("block")))
    # Qualifying turns strictly before each question's turn (ties excluded).
    before = Window.partitionBy("session_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    counted = base.withColumn("qc", F.count(F.when(F.col("ok"), 1)).over(before))
    wanted = counted.select("question_id", "session_id", "qc",
                            F.explode(F.sequence(F.greatest(F.col("qc") - (turns_kept - 1), F.lit(1)),
                                                 F.greatest(F.col("qc"), F.lit(1)))).alias("qi"))
    wanted = wanted.where(F.col("qc") > 0)
    picked = (wanted.join(qualifying, ["session_id", "qi"])
              .groupBy("question_id").agg(F.array_sort(F.collect_list(F.struct("qi", "block"))).alias("bs")))
    out = counted.select("question_id").join(picked, "question_id", "left")
    n = F.coalesce(F.size("bs"), F.lit(0))
    text = F.array_join(F.transform("bs", lambda x: x["block"]), "\n\n")
    history = F.when(F.col("bs").isNull(), F.lit("")).otherwise(
        F.concat(F.lit("Prior conversation:\n"), text, F.lit("\n\n")))
    return out.select("question_id", F.greatest(n, F.lit(0)).cast("int").alias("n_turns"),
                      history.alias("history"))


def eval_case_scoring(cases: DataFrame, runs: DataFrame) -> DataFrame:
    """Score each evaluation run of each case: right segments retrieved, no
    forbidden number among the answer's numbers, all numbers backed, pass."""
    r = with_verdicts(runs.dropDuplicates(["run_id", "case_id"]))
    j = r.join(cases.select("case_id", "expected_segment_ids", "forbidden_numbers"), "case_id")
    overlap = ((F.size("expected_segment_ids") == 0)
               | F.coalesce(F.arrays_overlap("expected_segment_ids", "retrieved_segment_ids"), F.lit(False)))
    hits = F.filter("forbidden_numbers", lambda f: F.array_contains(F.col("numbers_found"), f))
    scored = j.select("run_id", "case_id", overlap.alias("overlap_ok"), hits.alias("forbidden_hits"),
                      "validated")
    return scored.withColumn("passed", F.col("validated") & F.col("overlap_ok")
                             & (F.size("forbidden_hits") == 0))


def eval_pass_rate(scored: DataFrame) -> DataFrame:
    """Per evaluation run: cases scored, passed, pass rate, all passed."""
    return (scored.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_cases"),
                                         F.count(F.when(F.col("passed"), 1)).alias("n_passed"))
            .select("run_id", F.col("n_cases").cast("long").alias("n_cases"),
                    F.col("n_passed").cast("long").alias("n_passed"),
                    (F.col("n_passed") / F.col("n_cases")).alias("pass_rate"),
                    (F.col("n_passed") == F.col("n_cases")).alias("all_passed")))


def assistant_quality_report(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per UTC day and route, how the assistant's questions ended and how long answers took.

    A question is ``unanswered`` without a final answer, else ``refused``, else answered at the
    ``first_try`` or the ``second_try``.  ``unsupported_numbers`` are those of all its attempts.  The
    median time runs to the latest attempt; questions answered before they were asked, by skewed
    clocks, don't count for it.
    """
    attempts = with_verdicts(distinct_attempts(answers)).groupBy("question_id").agg(
        F.sum(F.size("unsupported")).alias("unsupported"), F.max("answered_at").alias("answered_at"),
        F.bool_or((F.col("attempt") == 1) & F.col("validated")).alias("at_once"))
    ended = final_answer_select(questions, answers).select("question_id", "final_answer", "refused")
    seconds = (F.unix_micros("answered_at") - F.unix_micros("asked_at")) / 1_000_000
    # a day is counted from microseconds, so the session's time zone doesn't matter
    day = F.date_from_unix_date(F.floor(F.unix_micros("asked_at") / 86_400_000_000).cast("int"))
    outcome = (F.when(F.coalesce("final_answer", F.lit("")) == "", "unanswered").when(F.col("refused"), "refused")
               .when(F.col("at_once"), "first_try").otherwise("second_try"))
    rows = (questions.select("question_id", "asked_at").join(ended, "question_id")
            .join(question_routing(questions).select("question_id", "route"), "question_id")
            .join(attempts, "question_id", "left")
            .select(day.alias("asked_on"), "route", outcome.alias("outcome"), "unsupported", seconds.alias("seconds")))
    outcomes = ("first_try", "second_try", "refused", "unanswered")
    return rows.groupBy("asked_on", "route").agg(
        F.count("*").alias("questions"), *[F.count_if(F.col("outcome") == name).alias(name) for name in outcomes],
        F.coalesce(F.sum("unsupported"), F.lit(0)).alias("unsupported_numbers"),
        F.median(F.when(F.col("seconds") >= 0, F.col("seconds"))).alias("median_seconds"))
