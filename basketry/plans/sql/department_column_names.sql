-- Department labels with their feature-column names; the first label per name wins.
WITH labels AS (
    SELECT DISTINCT coalesce(DEPARTMENT, 'UNKNOWN') AS department FROM product
    UNION SELECT 'UNKNOWN'
), named AS (
    SELECT department,
           'dept_' || CASE WHEN regexp_replace(regexp_replace(department, '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') = '' THEN 'unknown'
                   ELSE lower(regexp_replace(regexp_replace(department, '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')) END || '_pct' AS column_name
    FROM labels
)
SELECT department, column_name, department = min(department) OVER (PARTITION BY column_name) AS is_first
FROM named
