-- The ten partners of each product by lift, among pairs found in ten or more baskets.
WITH lines AS (SELECT DISTINCT household_key, BASKET_ID, PRODUCT_ID FROM transaction_data),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT household_key, BASKET_ID FROM lines)),
counts AS (SELECT PRODUCT_ID, count(*) AS baskets FROM lines GROUP BY 1),
pairs AS (SELECT a.PRODUCT_ID AS product_id, b.PRODUCT_ID AS partner_id, count(*) AS pair_baskets
          FROM lines a JOIN lines b USING (household_key, BASKET_ID) WHERE a.PRODUCT_ID <> b.PRODUCT_ID
          GROUP BY 1, 2 HAVING count(*) >= 10),
ranked AS (SELECT p.*, c.baskets AS product_baskets, d.baskets AS partner_baskets,
                  row_number() OVER (PARTITION BY p.product_id ORDER BY pair_baskets::DOUBLE / d.baskets DESC,
                                     pair_baskets DESC, partner_id) AS partner_rank
           FROM pairs p JOIN counts c ON c.PRODUCT_ID = p.product_id JOIN counts d ON d.PRODUCT_ID = p.partner_id)
SELECT product_id, partner_rank::INTEGER AS partner_rank, partner_id, product_baskets, partner_baskets, pair_baskets,
       pair_baskets::DOUBLE / product_baskets AS confidence,
       pair_baskets::DOUBLE * n / (product_baskets::DOUBLE * partner_baskets) AS lift
FROM ranked, n WHERE partner_rank <= 10
