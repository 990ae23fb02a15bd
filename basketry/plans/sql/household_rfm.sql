-- Recency, frequency and monetary value per household.
WITH g AS (SELECT max(WEEK_NO) AS max_week FROM transaction_data),
h AS (
    SELECT household_key, max(WEEK_NO) AS last_week, min(WEEK_NO) AS first_week,
           count(DISTINCT DAY) AS n_trips, sum(SALES_VALUE) AS spend
    FROM transaction_data GROUP BY household_key
)
SELECT household_key, CAST(last_week AS INTEGER) AS last_trip_week,
       CAST(g.max_week - last_week AS INTEGER) AS recency,
       CASE WHEN last_week - first_week + 1 > 0 THEN n_trips::DOUBLE / (last_week - first_week + 1) ELSE 0 END AS frequency,
       CASE WHEN n_trips > 0 THEN spend / n_trips ELSE 0 END AS monetary
FROM h, g
