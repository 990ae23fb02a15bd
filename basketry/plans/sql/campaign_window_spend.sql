-- Household x campaign: received flag and spend inside the campaign window.
WITH h AS (SELECT DISTINCT household_key FROM transaction_data),
panel AS (SELECT h.household_key, c.CAMPAIGN, c.START_DAY, c.END_DAY FROM h, campaign_desc c),
exposed AS (SELECT DISTINCT household_key, CAMPAIGN FROM campaign_table),
spend AS (
    SELECT p.household_key, p.CAMPAIGN, sum(t.SALES_VALUE) AS s
    FROM panel p JOIN transaction_data t ON t.household_key = p.household_key AND t.DAY BETWEEN p.START_DAY AND p.END_DAY
    GROUP BY 1, 2
)
SELECT p.household_key, p.CAMPAIGN AS campaign, CASE WHEN e.household_key IS NULL THEN 0 ELSE 1 END AS exposed,
       coalesce(s.s, 0) AS campaign_spend
FROM panel p LEFT JOIN exposed e USING (household_key, CAMPAIGN) LEFT JOIN spend s USING (household_key, CAMPAIGN)
