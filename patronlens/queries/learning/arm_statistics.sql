-- uses: current_rewards
SELECT *, alpha / (alpha + beta) AS expected, alpha / sum(alpha) OVER () AS alpha_share
FROM (
    SELECT arm, count(reward) AS rewards, 1 + coalesce(fsum(reward) FILTER (reward > 0), 0) AS alpha,
           1 - coalesce(fsum(reward) FILTER (reward < 0), 0) + count(*) FILTER (reward = 0) AS beta
    FROM bandit_arms LEFT JOIN current_rewards ON arm_chosen = arm
    GROUP BY arm
)
