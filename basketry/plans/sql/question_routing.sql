-- Lookup or search route, ambiguity flag and segment id per question.
WITH q AS (
    SELECT question_id, lower(question) AS q,
           TRY_CAST(nullif(regexp_extract(question, '(?i)segment\s+([0-9]+)', 1), '') AS INTEGER) AS explicit,
           nullif(regexp_extract(question, '\b([0-9]+)\b', 1), '') AS num_text
    FROM chat_questions
), f AS (
    SELECT *, coalesce(list_bool_or([contains(q, w) FOR w IN ['uplift', 'incremental', 'promo', 'recommend', 'product', 'target', 'profile', 'metric', 'size', 'household']]), false) AS kw,
           coalesce(list_bool_or([contains(q, w) FOR w IN ['who are', 'what are', 'which segment']]), false) AS phrase
    FROM q
)
SELECT question_id,
       CASE WHEN explicit IS NOT NULL OR (kw AND num_text IS NOT NULL) THEN 'lookup' ELSE 'search' END AS route,
       coalesce(explicit IS NULL AND NOT phrase AND kw AND num_text IS NULL, false) AS needs_model,
       CASE WHEN explicit IS NOT NULL THEN explicit
            WHEN kw AND num_text IS NOT NULL THEN TRY_CAST(num_text AS INTEGER) END AS segment_id
FROM f
