SELECT account_id, customer_id, max(computed_at) AS last_computed_at,
       bool_or(computed_at > TIMESTAMP '2025-06-30 17:50:00') AS needs_segments,
       bool_or(computed_at > TIMESTAMP '2025-06-30 17:50:00'
           AND metric_name NOT IN ('clv_tier', 'days_since_last_purchase', 'discount_sensitivity', 'churn_risk_score')
       ) AS needs_features
FROM customer_counters
GROUP BY ALL
