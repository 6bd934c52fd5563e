-- uses: feature_refresh_full, changed_profiles, store_entries
WITH fresh AS (
    SELECT 'customer:' || account_id || ':' || customer_id AS feature_key, true AS refreshed,
           lifecycle_state, clv_tier, avg_order_value, churn_risk_score, discount_sensitivity,
           epoch_ms(TIMESTAMP '2025-06-30 18:00:00')::VARCHAR AS updated_at,
           TIMESTAMP '2025-07-02 18:00:00' AS expires_at
    FROM feature_refresh_full JOIN changed_profiles USING (account_id, customer_id)
    WHERE needs_features
)
SELECT * FROM fresh
UNION ALL
SELECT feature_key, false, lifecycle_state, clv_tier, avg_order_value, churn_risk_score, discount_sensitivity,
       updated_text, expires_at
FROM store_entries ANTI JOIN fresh USING (feature_key)
WHERE unexpired
