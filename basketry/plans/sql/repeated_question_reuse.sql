-- Each question pointed at the earliest question with the same trimmed, lower-cased text.
WITH n AS (
    SELECT question_id, asked_at, lower(regexp_replace(question, '^\s+|\s+$', '', 'g')) AS normalized FROM chat_questions
), first_ AS (
    SELECT normalized, arg_min(question_id, (asked_at, question_id)) AS src FROM n WHERE normalized IS NOT NULL GROUP BY 1
)
SELECT n.question_id, n.normalized, coalesce(f.src, n.question_id) AS source_question_id,
       coalesce(f.src, n.question_id) <> n.question_id AS is_repeat
FROM n LEFT JOIN first_ f USING (normalized)
