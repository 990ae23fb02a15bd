-- Per coupon and campaign: redemptions, and spend on its products by redeemers and by all others.
WITH offers AS (SELECT DISTINCT c.COUPON_UPC, c.CAMPAIGN, c.PRODUCT_ID, d.START_DAY, d.END_DAY
                FROM coupon c JOIN campaign_desc d USING (CAMPAIGN)),
sales AS (SELECT o.COUPON_UPC, o.CAMPAIGN, t.SALES_VALUE AS v, t.DAY >= o.START_DAY AS during,
                 EXISTS (SELECT 1 FROM coupon_redempt r WHERE r.COUPON_UPC = o.COUPON_UPC AND r.CAMPAIGN = o.CAMPAIGN
                         AND r.household_key = t.household_key) AS redeemer
          FROM offers o JOIN transaction_data t ON t.PRODUCT_ID = o.PRODUCT_ID
           AND t.DAY BETWEEN 2 * o.START_DAY - o.END_DAY - 1 AND o.END_DAY),
sums AS (SELECT COUPON_UPC, CAMPAIGN, sum(v) FILTER (redeemer AND NOT during) AS rb, sum(v) FILTER (redeemer AND during) AS rd,
                sum(v) FILTER (NOT redeemer AND NOT during) AS ob, sum(v) FILTER (NOT redeemer AND during) AS od
         FROM sales GROUP BY 1, 2),
red AS (SELECT COUPON_UPC, CAMPAIGN, count(*) AS n, count(DISTINCT household_key) AS h FROM coupon_redempt GROUP BY 1, 2),
base AS (SELECT COUPON_UPC, CAMPAIGN, count(PRODUCT_ID) AS n_products FROM offers GROUP BY 1, 2)
SELECT COUPON_UPC AS coupon_upc, CAMPAIGN AS campaign, n_products, coalesce(n, 0) AS redemptions, coalesce(h, 0) AS redeemers,
       coalesce(rb, 0)::DOUBLE AS redeemer_before, coalesce(rd, 0)::DOUBLE AS redeemer_during,
       coalesce(ob, 0)::DOUBLE AS other_before, coalesce(od, 0)::DOUBLE AS other_during
FROM base LEFT JOIN red USING (COUPON_UPC, CAMPAIGN) LEFT JOIN sums USING (COUPON_UPC, CAMPAIGN)
