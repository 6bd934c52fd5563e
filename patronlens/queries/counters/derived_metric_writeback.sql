-- uses: live_profiles, current_counters
WITH scores AS (
    SELECT account_id, customer_id,
           coalesce(list_position(['low', 'medium', 'high', 'vip'], clv_tier), 1)::DOUBLE AS clv_tier,
           coalesce(trunc(days_since_last_purchase), 999) AS days_since_last_purchase,
           coalesce(discount_sensitivity, 0) AS discount_sensitivity,
           coalesce(churn_risk_score, 0) AS churn_risk_score
    FROM live_profiles
), fresh AS (
    UNPIVOT scores ON COLUMNS(* EXCLUDE (account_id, customer_id)) INTO NAME metric_name VALUE metric_value
)
SELECT *, TIMESTAMP '2025-06-30 18:00:00' AS computed_at, true AS written FROM fresh
UNION ALL
SELECT * EXCLUDE (versions), false
FROM current_counters ANTI JOIN fresh USING (account_id, customer_id, metric_name)
WHERE metric_name IN ('clv_tier', 'days_since_last_purchase', 'discount_sensitivity', 'churn_risk_score')
