-- Reach and coupon redemption per campaign.
WITH rec AS (SELECT CAMPAIGN, count(DISTINCT household_key) AS recipients FROM campaign_table GROUP BY 1),
red AS (
    SELECT r.CAMPAIGN, count(*) AS redemptions, count(DISTINCT r.household_key) AS redeemers,
           count(*) FILTER (WHERE r.DAY BETWEEN d.START_DAY AND d.END_DAY) AS in_window
    FROM coupon_redempt r JOIN campaign_desc d USING (CAMPAIGN) GROUP BY 1
), both_ AS (
    SELECT a.CAMPAIGN, count(*) AS rr
    FROM (SELECT DISTINCT CAMPAIGN, household_key FROM campaign_table) a
    JOIN (SELECT DISTINCT CAMPAIGN, household_key FROM coupon_redempt) b USING (CAMPAIGN, household_key)
    GROUP BY 1
)
SELECT d.CAMPAIGN AS campaign, coalesce(rec.recipients, 0) AS recipients, coalesce(red.redemptions, 0) AS redemptions,
       coalesce(red.redeemers, 0) AS redeemers, coalesce(red.in_window, 0) AS in_window,
       coalesce(both_.rr, 0) AS redeeming_recipients,
       CASE WHEN coalesce(rec.recipients, 0) > 0 THEN coalesce(both_.rr, 0)::DOUBLE / rec.recipients END AS redeem_rate
FROM campaign_desc d LEFT JOIN rec USING (CAMPAIGN) LEFT JOIN red USING (CAMPAIGN) LEFT JOIN both_ USING (CAMPAIGN)
