-- uses: store_entries
SELECT account_id, customer_id, last_counter_at,
       CASE
           WHEN feature_key IS NULL THEN 'missing'
           WHEN NOT unexpired THEN 'expired'
           WHEN versions IS NULL THEN 'orphan'
           WHEN coalesce(updated_at, 0) < epoch_ms(last_counter_at) THEN 'stale'
           ELSE 'fresh'
       END AS status
FROM (
    SELECT account_id, customer_id, count(*) AS versions,
           max(computed_at) FILTER (
               metric_name NOT IN ('clv_tier', 'days_since_last_purchase', 'discount_sensitivity', 'churn_risk_score')
           ) AS last_counter_at
    FROM customer_counters
    GROUP BY ALL
)
FULL JOIN (SELECT * FROM store_entries WHERE is_profile) USING (account_id, customer_id)
