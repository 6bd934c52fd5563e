-- uses: named_actions
WITH recipients AS (
    SELECT a.campaign_id, a.arm, r.reward
    FROM named_actions a
    JOIN campaigns c ON c.campaign_id = a.campaign_id
    LEFT JOIN reward_log r
        ON r.account_id = a.account_id AND r.customer_id = a.customer_id AND r.arm_chosen = a.arm
        AND r.decided_at BETWEEN c.created_at AND c.created_at + INTERVAL 72 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY a.campaign_id, a.account_id, a.customer_id, a.arm
        ORDER BY r.decided_at, r.logged_at DESC, r.reward DESC
    ) = 1
)
SELECT campaign_id, arm, count(*) AS recipients, count(reward) AS rewarded,
       count(*) FILTER (reward >= 1) AS conversions, round(coalesce(fsum(reward), 0), 6) AS total_reward,
       conversions / count(*) AS conversion_rate, total_reward / nullif(rewarded, 0) AS mean_reward
FROM recipients
GROUP BY campaign_id, arm
