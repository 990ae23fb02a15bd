WITH days AS (
  SELECT DISTINCT household_key, PRODUCT_ID, DAY FROM transaction_data WHERE QUANTITY > 0
), gaps AS (
  SELECT *, DAY - lag(DAY) OVER (PARTITION BY household_key, PRODUCT_ID ORDER BY DAY) AS gap FROM days
), pairs AS (
  SELECT household_key, PRODUCT_ID, count(*) AS purchase_days, quantile_cont(gap, 0.5) AS usual_gap, max(DAY) AS last_day
  FROM gaps GROUP BY ALL HAVING count(*) >= 4
)
SELECT household_key, PRODUCT_ID AS product_id, purchase_days, usual_gap, last_day, last_day + usual_gap AS due_day,
       (SELECT max(DAY) FROM transaction_data) - (last_day + usual_gap) AS days_overdue
FROM pairs
