WITH store_weeks AS (
  SELECT DISTINCT STORE_ID, WEEK_NO FROM transaction_data
), hits AS (
  SELECT PRODUCT_ID, STORE_ID, WEEK_NO, coalesce(max(try_cast(trim(DISPLAY) AS DOUBLE) <> 0), false) AS display,
         coalesce(max(trim(MAILER) NOT IN ('0', '')), false) AS mailer
  FROM causal_data SEMI JOIN store_weeks USING (STORE_ID, WEEK_NO) GROUP BY ALL
), sold AS (
  SELECT PRODUCT_ID, STORE_ID, WEEK_NO, sum(SALES_VALUE) AS sales FROM transaction_data GROUP BY ALL
), cells AS (  -- every product with a placement in every week of the stores that had one
  SELECT p.PRODUCT_ID, w.STORE_ID, w.WEEK_NO, coalesce(s.sales, 0) AS sales,
         CASE WHEN h.display AND h.mailer THEN 'both' WHEN h.display THEN 'display' WHEN h.mailer THEN 'mailer' END AS placement
  FROM (SELECT DISTINCT PRODUCT_ID, STORE_ID FROM hits WHERE display OR mailer) p JOIN store_weeks w USING (STORE_ID)
  LEFT JOIN sold s USING (PRODUCT_ID, STORE_ID, WEEK_NO) LEFT JOIN hits h USING (PRODUCT_ID, STORE_ID, WEEK_NO)
), usual AS (
  SELECT PRODUCT_ID, STORE_ID, avg(sales) AS usual FROM cells WHERE placement IS NULL GROUP BY ALL
)
SELECT PRODUCT_ID AS product_id, placement, count(*) AS store_weeks, sum(sales) AS sales, sum(usual) AS expected_sales,
       CASE WHEN sum(usual) >= 0.000001 THEN sum(sales) / sum(usual) END AS sales_ratio
FROM cells JOIN usual USING (PRODUCT_ID, STORE_ID) WHERE placement IS NOT NULL GROUP BY ALL
