-- Lines, spend, distinct products, first day and week per household basket.
SELECT household_key, BASKET_ID, count(*) AS n_lines, sum(SALES_VALUE) AS basket_spend,
       count(DISTINCT PRODUCT_ID) AS n_products, min(DAY) AS basket_day, min(WEEK_NO) AS basket_week
FROM transaction_data GROUP BY household_key, BASKET_ID
