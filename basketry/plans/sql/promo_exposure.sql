-- Display and mailer hit rates over transaction x promotion-record pairs per household.
WITH pairs AS (
    SELECT t.household_key,
           CASE WHEN TRY_CAST(trim(c.DISPLAY) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(c.DISPLAY) AS DOUBLE) <> 0 THEN 1 ELSE 0 END AS d,
           CASE WHEN c.MAILER IS NOT NULL AND trim(c.MAILER) NOT IN ('0', '') THEN 1 ELSE 0 END AS m
    FROM transaction_data t JOIN causal_data c USING (PRODUCT_ID, STORE_ID, WEEK_NO)
), agg AS (SELECT household_key, count(*) AS n, avg(d) AS dr, avg(m) AS mr FROM pairs GROUP BY 1)
SELECT h.household_key, coalesce(a.n, 0) AS n_matched, coalesce(a.dr, 0) AS display_exposure_rate,
       coalesce(a.mr, 0) AS mailer_exposure_rate
FROM (SELECT DISTINCT household_key FROM transaction_data) h LEFT JOIN agg a USING (household_key)
