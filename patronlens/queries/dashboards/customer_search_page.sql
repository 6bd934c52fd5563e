-- uses: live_profiles
SELECT account_id, customer_id, row_number() OVER (ORDER BY customer_id, account_id) AS row_no,
       (row_no - 1) // 50 + 1 AS page_no, count(*) OVER () AS total,
       coalesce(lifecycle_state, 'unknown') AS lifecycle_state, coalesce(clv_tier, 'unknown') AS clv_tier,
       coalesce(churn_risk_score, 0) AS churn_risk_score, coalesce(updated_text, '') AS updated_at
FROM live_profiles
WHERE contains(lower(customer_id), lower('1:CUST'))
