-- Household spend share in each top-department column, 0 where absent.
WITH p AS (
    SELECT * FROM (
        SELECT PRODUCT_ID, DEPARTMENT,
               row_number() OVER (PARTITION BY PRODUCT_ID ORDER BY DEPARTMENT NULLS LAST, BRAND NULLS LAST, COMMODITY_DESC NULLS LAST) AS rn
        FROM product) WHERE rn = 1
), e AS (
    SELECT t.household_key, coalesce(p.DEPARTMENT, 'UNKNOWN') AS department, t.SALES_VALUE
    FROM transaction_data t LEFT JOIN p USING (PRODUCT_ID)
), top AS (
    SELECT department FROM (SELECT department, sum(SALES_VALUE) AS s FROM e GROUP BY 1)
    ORDER BY s DESC, department LIMIT 8
), named AS (
    SELECT department,
           'dept_' || CASE WHEN regexp_replace(regexp_replace(department, '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') = '' THEN 'unknown'
                   ELSE lower(regexp_replace(regexp_replace(department, '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')) END || '_pct' AS column_name
    FROM top
), hd AS (SELECT household_key, department, sum(SALES_VALUE) AS s FROM e GROUP BY 1, 2),
ht AS (SELECT household_key, sum(s) AS total FROM hd GROUP BY 1),
shares AS (
    SELECT hd.household_key, n.column_name, n.department,
           CASE WHEN ht.total <> 0 THEN hd.s / ht.total END AS share
    FROM hd JOIN named n USING (department) JOIN ht USING (household_key)
), picked AS (
    SELECT household_key, column_name, arg_min(share, department) AS share
    FROM shares WHERE share IS NOT NULL GROUP BY 1, 2
), grid AS (
    SELECT h.household_key, c.column_name
    FROM (SELECT DISTINCT household_key FROM transaction_data) h, (SELECT DISTINCT column_name FROM named) c
)
SELECT g.household_key, g.column_name, coalesce(p.share, 0) AS dept_pct
FROM grid g LEFT JOIN picked p USING (household_key, column_name)
