-- uses: store_entries
WITH requests (request_no, customer, account) AS (
    VALUES (1, 'acct_000001:guest', 'acct_000001'), (2, 'acct_000002:cust_0000001', 'acct_000002'),
           (3, 'acct_000002:cust_0000001', 'acct_000001'), (4, 'ACCT_000001:GUEST', 'acct_000001'),
           (5, 'acct_000003:cust_0000002', NULL), (6, 'cust_0000003', NULL)
), answers AS (
    SELECT request_no, min(feature_key) AS feature_key
    FROM requests LEFT JOIN store_entries ON unexpired AND if(
        account IS NULL,
        starts_with(feature_key, 'customer:') AND ends_with(feature_key[10:], ':' || customer),
        feature_key = 'customer:' || account || ':' || customer
    )
    GROUP BY ALL
), texts AS (
    SELECT feature_key, list_zip(
               ['email_open_rate_7d', 'email_open_rate_30d', 'purchase_count_30d', 'days_since_last_purchase',
                'avg_order_value', 'cart_abandon_rate_30d', 'preferred_send_hour', 'lifecycle_state', 'clv_tier',
                'churn_risk_score', 'discount_sensitivity', 'updated_at'],
               [email_open_rate_7d, email_open_rate_30d, purchase_count_30d, days_since_last_purchase,
                avg_order_value, cart_abandon_rate_30d, preferred_send_hour, lifecycle_state, clv_tier,
                churn_risk_score, discount_sensitivity, updated_at]
           ) AS fields
    FROM feature_hashes
)
SELECT request_no, feature_key IS NOT NULL AS found, feature_key,
       map_from_entries([field FOR field IN fields IF field[2] IS NOT NULL]) AS features,
       if(found, coalesce(clv_tier, 'unknown'), NULL) AS clv_tier,
       if(found, coalesce(churn_risk_score, 0), NULL) AS churn_risk_score,
       if(found, coalesce(discount_sensitivity, 0), NULL) AS discount_sensitivity
FROM answers LEFT JOIN store_entries USING (feature_key) LEFT JOIN texts USING (feature_key)
