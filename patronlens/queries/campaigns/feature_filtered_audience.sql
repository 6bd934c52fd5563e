-- uses: current_membership, live_profiles
WITH members AS (
    SELECT DISTINCT audience, account_id, customer_id
    FROM current_membership JOIN (
        VALUES ('worth_saving', 'at_risk'), ('worth_saving', 'vip_lapsed'),
               ('full_price_browsers', 'active_browsers'), ('full_price_browsers', 'cart_abandoners')
    ) AS wanted(audience, segment_name) USING (segment_name)
    WHERE in_segment = 1
), contacts AS (
    SELECT account_id, customer_id, max(decided_at) AS last_decided_at FROM decision_log GROUP BY ALL
)
SELECT audience, account_id, customer_id,
       list_filter(
           if(audience = 'worth_saving',
              [if(clv_tier IN ('high', 'vip'), NULL, 'clv_tier'),
               if(churn_risk_score >= 0.2, NULL, 'churn_risk_score'),
               if(email_open_rate_30d > 0.1, NULL, 'email_open_rate_30d')],
              [if(lifecycle_state <> 'new', NULL, 'lifecycle_state'),
               if(discount_sensitivity < 0.6, NULL, 'discount_sensitivity'),
               if(days_since_last_purchase BETWEEN 7 AND 90, NULL, 'days_since_last_purchase')]),
           lambda field: field IS NOT NULL
       ) AS failed_filters,
       CASE
           WHEN lifecycle_state = 'churned' THEN 'suppressed'
           WHEN last_decided_at >= TIMESTAMP '2025-06-23 18:00:00' THEN 'recent_contact'
           WHEN len(failed_filters) > 0 THEN 'feature_filter'
       END AS exclusion,
       exclusion IS NULL AS eligible
FROM members LEFT JOIN live_profiles USING (account_id, customer_id) LEFT JOIN contacts USING (account_id, customer_id)
