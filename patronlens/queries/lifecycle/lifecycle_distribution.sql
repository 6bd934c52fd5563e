-- uses: live_profiles
SELECT account_id, state AS lifecycle_state, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY account_id) AS share,
       avg(coalesce(churn_risk_score, 0)) AS mean_churn_risk
FROM (SELECT *, coalesce(lifecycle_state, 'unknown') AS state FROM live_profiles)
GROUP BY account_id, state
