-- uses: live_profiles, customer_segment_lists, distinct_decisions
SELECT account_id, customer_id,
       coalesce(lifecycle_state, 'unknown') AS lifecycle_state, coalesce(clv_tier, 'unknown') AS clv_tier,
       coalesce(churn_risk_score, 0) AS churn_risk_score, coalesce(discount_sensitivity, 0) AS discount_sensitivity,
       coalesce(member_of, []) AS segments, coalesce(decisions, 0) AS decisions, last_decided_at, last_arm
FROM live_profiles
FULL JOIN customer_segment_lists USING (account_id, customer_id)
FULL JOIN (
    SELECT account_id, customer_id, count(*) AS decisions, max(decided_at) AS last_decided_at,
           first(arm_chosen ORDER BY decided_at DESC, arm_chosen) AS last_arm
    FROM distinct_decisions
    GROUP BY ALL
) USING (account_id, customer_id)
