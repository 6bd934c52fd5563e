-- uses: policy_sends
WITH totals AS (
    SELECT account_id, policy, count(*) AS targeted, fsum(probability) AS conversions,
           conversions / targeted AS conversion_rate, 62.5 * conversions AS revenue,
           count(*) FILTER (arm IN ('email_10pct_discount', 'email_free_shipping')) AS discount_sends,
           discount_sends::DOUBLE AS discount_cost, count(*) FILTER (unnecessary_discount) AS unnecessary_discounts
    FROM policy_sends
    GROUP BY account_id, policy
)
SELECT t.*, round(t.revenue - u.revenue, 6) AS revenue_delta, round(t.discount_cost - u.discount_cost, 6) AS cost_delta
FROM totals t JOIN totals u ON u.account_id = t.account_id AND u.policy = 'uniform'
