-- Count, mean, sample deviation, min and max of the six basic household measures.
WITH per_basket AS (SELECT household_key, BASKET_ID, count(*) AS lines FROM transaction_data GROUP BY 1, 2),
b AS (SELECT household_key, count(*) AS n_baskets, avg(lines) AS avg_basket_size FROM per_basket GROUP BY 1),
f AS (
    SELECT t.household_key, sum(SALES_VALUE) AS total_spend, b.n_baskets, count(DISTINCT DAY) AS n_trips,
           b.avg_basket_size, count(DISTINCT PRODUCT_ID) AS n_unique_products,
           max(WEEK_NO) - min(WEEK_NO) + 1 AS tenure_weeks
    FROM transaction_data t JOIN b USING (household_key) GROUP BY t.household_key, b.n_baskets, b.avg_basket_size
), long AS (
    UNPIVOT (SELECT household_key, total_spend::DOUBLE AS total_spend, n_baskets::DOUBLE AS n_baskets,
                    n_trips::DOUBLE AS n_trips, avg_basket_size::DOUBLE AS avg_basket_size,
                    n_unique_products::DOUBLE AS n_unique_products, tenure_weeks::DOUBLE AS tenure_weeks FROM f)
    ON total_spend, n_baskets, n_trips, avg_basket_size, n_unique_products, tenure_weeks
    INTO NAME feature VALUE v
)
SELECT feature, count(v) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev,
       min(v) AS min, max(v) AS max
FROM long GROUP BY feature
