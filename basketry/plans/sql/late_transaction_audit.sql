-- Rows, late rows (over 3 days after the start of their DAY), share and largest delay per week.
WITH d AS (
    SELECT WEEK_NO, (epoch_us(ingested_at) - epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_days(DAY - 1))) / 86400000000.0 AS delay
    FROM transaction_data
)
SELECT WEEK_NO, count(*) AS n_rows, count(*) FILTER (WHERE delay > 3) AS n_late,
       (count(*) FILTER (WHERE delay > 3))::DOUBLE / count(*) AS late_share, max(delay) AS max_delay_days
FROM d GROUP BY WEEK_NO
