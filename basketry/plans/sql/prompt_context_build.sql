-- The prompt text of each logged answer attempt.
SELECT a.question_id, a.attempt,
       'Context:' || chr(10) || a.context || chr(10) || chr(10) || 'Question: ' || q.question || chr(10) || chr(10) || 'Answer using only the context above.' AS prompt
FROM (SELECT DISTINCT question_id, attempt, context FROM chat_answers) a JOIN chat_questions q USING (question_id)
