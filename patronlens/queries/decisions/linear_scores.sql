-- uses: live_profiles
SELECT account_id, customer_id, arm, arm_order,
       list_dot_product(weights, list_transform(
           [email_open_rate_7d, email_open_rate_30d, purchase_count_30d, days_since_last_purchase,
            avg_order_value, cart_abandon_rate_30d, churn_risk_score, discount_sensitivity],
           lambda feature: coalesce(feature, 0)
       )) AS linear_score,
       linear_score + alpha / (alpha + beta) AS score
FROM (SELECT *, unnest((SELECT list(bandit_arms) FROM bandit_arms), max_depth := 2) FROM live_profiles)
