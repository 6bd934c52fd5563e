-- uses: live_profiles
SELECT account_id, customer_id, count(*) OVER (PARTITION BY account_id) AS suppressed_count
FROM live_profiles
WHERE lifecycle_state = 'churned'
