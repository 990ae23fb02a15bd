-- tf x ln((N+1)/(df+1)) term weights of the distinct context cards, L2-normalised per card.
WITH cards AS (
    SELECT DISTINCT card FROM (
        SELECT unnest(string_split(context, chr(10) || chr(10) || '---' || chr(10) || chr(10))) AS card
        FROM chat_answers WHERE context IS NOT NULL) WHERE card <> ''
), n AS (SELECT count(*) AS n FROM cards),
terms AS (SELECT card, unnest(regexp_extract_all(lower(card), '[a-z0-9]+')) AS term FROM cards),
tf AS (SELECT card, term, count(*) AS tf FROM terms GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
w AS (SELECT tf.card, tf.term, tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS w FROM tf JOIN df USING (term), n)
SELECT card, term, CASE WHEN sqrt(sum(w * w) OVER (PARTITION BY card)) > 0 THEN w / sqrt(sum(w * w) OVER (PARTITION BY card)) ELSE 0 END AS weight
FROM w
