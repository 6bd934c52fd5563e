-- uses: live_profiles
SELECT account_id, customer_id,
       coalesce(email_open_rate_7d, 0) AS email_open_rate_7d,
       coalesce(email_open_rate_30d, 0) AS email_open_rate_30d,
       coalesce(try_cast(trunc(purchase_count_30d) AS BIGINT), 0) AS purchase_count_30d,
       coalesce(try_cast(trunc(days_since_last_purchase) AS BIGINT), 999) AS days_since_last_purchase,
       coalesce(avg_order_value, 0) AS avg_order_value,
       coalesce(cart_abandon_rate_30d, 0) AS cart_abandon_rate_30d,
       coalesce(try_cast(trunc(preferred_send_hour) AS INT), 12) AS preferred_send_hour,
       coalesce(lifecycle_state, 'new') AS lifecycle_state,
       coalesce(clv_tier, 'low') AS clv_tier,
       coalesce(churn_risk_score, 0) AS churn_risk_score,
       coalesce(discount_sensitivity, 0) AS discount_sensitivity,
       coalesce(try_cast(trunc(updated_at) AS BIGINT), 0) AS updated_at
FROM live_profiles
