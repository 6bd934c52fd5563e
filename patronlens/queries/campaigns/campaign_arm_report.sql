-- uses: named_actions
WITH counted AS (
    SELECT campaign_id, coalesce(arm, 'none') AS arm, c.account_id, status, excluded_count, count(a.arm) AS action_count
    FROM campaigns c LEFT JOIN named_actions a USING (campaign_id)
    GROUP BY ALL
)
SELECT campaign_id, arm, account_id, status, action_count,
       sum(action_count) OVER (PARTITION BY campaign_id)::BIGINT AS scheduled_count,
       excluded_count, scheduled_count + excluded_count AS targeted_count,
       100 * action_count / greatest(scheduled_count, 1) AS percentage,
       row_number() OVER (PARTITION BY campaign_id ORDER BY action_count DESC, arm)::INT AS arm_rank
FROM counted
