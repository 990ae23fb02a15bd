-- Share of sales given up in retailer and coupon discounts per household.
SELECT household_key,
       coalesce(sum(RETAIL_DISC + COUPON_DISC), 0) AS total_discount,
       sum(SALES_VALUE) AS total_sales,
       CASE WHEN sum(SALES_VALUE) > 0 THEN abs(coalesce(sum(RETAIL_DISC + COUPON_DISC), 0)) / sum(SALES_VALUE) ELSE 0 END AS price_sensitivity
FROM transaction_data GROUP BY household_key
