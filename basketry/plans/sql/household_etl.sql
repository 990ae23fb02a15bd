-- One row per household: spend, baskets, trip days, products, tenure, mean lines per basket.
WITH per_basket AS (
    SELECT household_key, BASKET_ID, count(*) AS lines
    FROM transaction_data GROUP BY household_key, BASKET_ID
), baskets AS (
    SELECT household_key, count(*) AS n_baskets, avg(lines) AS avg_basket_size
    FROM per_basket GROUP BY household_key
)
SELECT t.household_key,
       sum(t.SALES_VALUE) AS total_spend,
       b.n_baskets,
       count(DISTINCT t.DAY) AS n_trips,
       b.avg_basket_size,
       count(DISTINCT t.PRODUCT_ID) AS n_unique_products,
       CAST(max(t.WEEK_NO) - min(t.WEEK_NO) + 1 AS INTEGER) AS tenure_weeks
FROM transaction_data t JOIN baskets b USING (household_key)
GROUP BY t.household_key, b.n_baskets, b.avg_basket_size
