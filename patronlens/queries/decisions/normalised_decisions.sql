-- uses: live_profiles
WITH options AS (
    SELECT account_id, customer_id,
           [coalesce(email_open_rate_7d, 0), coalesce(email_open_rate_30d, 0), coalesce(purchase_count_30d, 0) / 6,
            coalesce(avg_order_value, 0) / 500, coalesce(cart_abandon_rate_30d, 0) / 12,
            coalesce(churn_risk_score, 0) - 0.7] AS x,
           unnest(range(5)) AS arm_order,
           unnest(['email_no_offer', 'email_10pct_discount', 'email_free_shipping', 'sms_nudge', 'no_send']) AS arm,
           unnest([[0.5, 0.3, 0.5, 0.6, -0.4, -0.3], [0.2, 0.1, -0.3, -0.4, 0.1, 0.3], [0.2, 0.1, -0.1, 0, 0.7, 0.1],
                   [-0.9, -0.6, 0, 0, 0.1, 0.4], [-0.3, -0.2, 0.4, 0.1, -0.3, -0.6]]::DOUBLE[][]) AS weights
    FROM live_profiles
), best AS (
    SELECT *, 0.5 + list_dot_product(x, weights) AS score
    FROM options
    QUALIFY score >= max(score) OVER (PARTITION BY account_id, customer_id) - 1e-9
)
SELECT account_id, customer_id, arg_min(arm, arm_order) AS arm_chosen, arg_min(score, arm_order) AS score
FROM best
GROUP BY ALL
