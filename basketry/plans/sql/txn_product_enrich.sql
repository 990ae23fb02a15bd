-- Every transaction line with department (or UNKNOWN), brand and commodity of its product.
WITH p AS (
    SELECT * FROM (
        SELECT PRODUCT_ID, DEPARTMENT, BRAND, COMMODITY_DESC,
               row_number() OVER (PARTITION BY PRODUCT_ID ORDER BY DEPARTMENT NULLS LAST, BRAND NULLS LAST, COMMODITY_DESC NULLS LAST) AS rn
        FROM product) WHERE rn = 1
)
SELECT t.*, coalesce(p.DEPARTMENT, 'UNKNOWN') AS department, p.BRAND AS brand, p.COMMODITY_DESC AS commodity_desc
FROM transaction_data t LEFT JOIN p USING (PRODUCT_ID)
