-- Spend and lines per household and department.
WITH p AS (
    SELECT * FROM (
        SELECT PRODUCT_ID, DEPARTMENT,
               row_number() OVER (PARTITION BY PRODUCT_ID ORDER BY DEPARTMENT NULLS LAST, BRAND NULLS LAST, COMMODITY_DESC NULLS LAST) AS rn
        FROM product) WHERE rn = 1
)
SELECT t.household_key, coalesce(p.DEPARTMENT, 'UNKNOWN') AS department,
       sum(t.SALES_VALUE) AS dept_spend, count(*) AS n_lines
FROM transaction_data t LEFT JOIN p USING (PRODUCT_ID)
GROUP BY 1, 2
