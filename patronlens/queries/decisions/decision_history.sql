-- uses: current_rewards
SELECT account_id, customer_id,
       row_number() OVER (
           PARTITION BY account_id, customer_id ORDER BY decided_at DESC, arm_chosen, feature_snapshot
       )::INT AS row_no,
       arm_chosen, decided_at, feature_snapshot, reward
FROM (SELECT DISTINCT * FROM decision_log)
LEFT JOIN current_rewards USING (account_id, customer_id, arm_chosen, decided_at)
QUALIFY row_no <= 20
