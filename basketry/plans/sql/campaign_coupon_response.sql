-- Campaign rows, coupon redemptions and their ratio per household.
WITH h AS (SELECT DISTINCT household_key FROM transaction_data),
c AS (SELECT household_key, count(*) AS n FROM campaign_table GROUP BY 1),
r AS (SELECT household_key, count(*) AS n FROM coupon_redempt GROUP BY 1)
SELECT h.household_key, coalesce(c.n, 0) AS campaign_count, coalesce(r.n, 0) AS coupon_redemption_count,
       CASE WHEN coalesce(c.n, 0) > 0 THEN coalesce(r.n, 0)::DOUBLE / c.n ELSE 0 END AS promo_responsiveness
FROM h LEFT JOIN c USING (household_key) LEFT JOIN r USING (household_key)
