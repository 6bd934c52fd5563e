-- uses: live_profiles, feature_refresh_full
WITH inputs AS (
    SELECT account_id, customer_id, clv_tier AS stored_tier,
           coalesce(trunc(purchase_count_30d), 0)::BIGINT AS purchases,
           coalesce(avg_order_value, 0)::DECIMAL(18, 8) * 100 AS order_cents,
           coalesce(trunc(days_since_last_purchase), 999) AS days,
           coalesce(email_open_rate_7d, 0) AS email_open_rate_7d
    FROM live_profiles
)
SELECT account_id, customer_id,
       CASE
           WHEN purchases * order_cents > 200000 THEN 'vip'
           WHEN purchases * order_cents > 50000 THEN 'high'
           WHEN purchases * order_cents >= 5000 THEN 'medium'
           ELSE 'low'
       END AS clv_tier,
       (if(days > 90, 4, 0) + if(days > 180, 3, 0) + if(email_open_rate_7d < 0.1, 2, 0)) / 10 AS churn_risk_score,
       coalesce(discount_sensitivity, 0) AS discount_sensitivity,
       stored_tier IS DISTINCT FROM clv_tier AS tier_changed
FROM inputs
LEFT JOIN (SELECT account_id, customer_id, discount_sensitivity FROM feature_refresh_full)
    USING (account_id, customer_id)
