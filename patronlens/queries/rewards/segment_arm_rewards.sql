-- uses: current_rewards
WITH at_decision AS (
    SELECT segment_name, arm_chosen, reward, in_segment
    FROM current_rewards JOIN segment_membership USING (account_id, customer_id)
    WHERE evaluated_at <= decided_at
    QUALIFY row_number() OVER (
        PARTITION BY account_id, customer_id, arm_chosen, decided_at, segment_name
        ORDER BY evaluated_at DESC, in_segment DESC
    ) = 1
)
SELECT segment_name, arm_chosen, count(*) AS rewards, count(*) FILTER (reward >= 1) AS conversions,
       count(*) FILTER (reward < 0) AS unsubscribes, round(fsum(reward), 6) AS total_reward,
       total_reward / rewards AS mean_reward
FROM at_decision
WHERE in_segment = 1
GROUP BY segment_name, arm_chosen
