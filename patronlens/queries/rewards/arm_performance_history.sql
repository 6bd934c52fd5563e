-- uses: distinct_decisions, current_rewards
SELECT account_id, arm_chosen, count(*) AS selections, count(reward) AS rewarded,
       count(*) FILTER (reward >= 1) AS conversions, round(coalesce(fsum(reward), 0), 6) AS total_reward,
       total_reward / nullif(rewarded, 0) AS mean_reward, conversions / nullif(rewarded, 0) AS win_rate
FROM distinct_decisions LEFT JOIN current_rewards USING (account_id, customer_id, arm_chosen, decided_at)
WHERE decided_at BETWEEN TIMESTAMP '2025-06-23 18:00:00' AND TIMESTAMP '2025-06-30 18:00:00'
GROUP BY account_id, arm_chosen
