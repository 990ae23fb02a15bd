-- The segment number a question names as 'segment <n>'.
SELECT question_id,
       TRY_CAST(nullif(regexp_extract(question, '(?i)segment\s+([0-9]+)', 1), '') AS INTEGER) AS segment_id
FROM chat_questions
