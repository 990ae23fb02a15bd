-- The eight departments with the largest total spend.
WITH p AS (
    SELECT * FROM (
        SELECT PRODUCT_ID, DEPARTMENT,
               row_number() OVER (PARTITION BY PRODUCT_ID ORDER BY DEPARTMENT NULLS LAST, BRAND NULLS LAST, COMMODITY_DESC NULLS LAST) AS rn
        FROM product) WHERE rn = 1
), d AS (
    SELECT coalesce(p.DEPARTMENT, 'UNKNOWN') AS department, sum(t.SALES_VALUE) AS global_spend
    FROM transaction_data t LEFT JOIN p USING (PRODUCT_ID) GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY global_spend DESC, department) AS INTEGER) AS dept_rank, department, global_spend
FROM d ORDER BY global_spend DESC, department LIMIT 8
