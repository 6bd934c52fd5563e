-- uses: named_actions, goal_intents, suppression_list
WITH checked AS (
    SELECT a.*, created_at IS NULL AS unknown_campaign,
           [if(a.arm = 'no_send' OR a.arm NOT IN (SELECT arm FROM bandit_arms), 'bad_arm', NULL),
            if(NOT EXISTS (
                FROM decision_log d
                WHERE d.account_id = a.account_id AND d.customer_id = a.customer_id AND d.arm_chosen = a.arm
                    AND d.decided_at BETWEEN created_at AND a.scheduled_at
            ), 'no_decision', NULL),
            if(EXISTS (
                FROM customer_counters c
                WHERE c.account_id = a.account_id AND c.customer_id = a.customer_id
                    AND c.metric_name = 'unsubscribed_count' AND c.computed_at <= a.scheduled_at
            ), 'unsubscribed', NULL),
            if(exclusion_days > 0 AND EXISTS (
                FROM decision_log d
                WHERE d.account_id = a.account_id AND d.customer_id = a.customer_id AND d.decided_at < created_at
                    AND epoch_us(a.scheduled_at) - epoch_us(d.decided_at) <= exclusion_days::HUGEINT * 86400000000
            ), 'too_soon', NULL),
            if(a.scheduled_at > min(a.scheduled_at) OVER (PARTITION BY a.campaign_id, a.account_id, a.customer_id),
               'repeated', NULL)] AS broken,
           EXISTS (FROM suppression_list s WHERE s.account_id = a.account_id AND s.customer_id = a.customer_id)
               AS suppressed_now
    FROM (SELECT DISTINCT * FROM named_actions) a
    LEFT JOIN (FROM campaigns JOIN goal_intents USING (campaign_id)) USING (campaign_id, account_id)
)
SELECT campaign_id, account_id, customer_id, arm, scheduled_at,
       if(unknown_campaign, ['unknown_campaign'], list_filter(broken, lambda rule: rule IS NOT NULL)) AS violations,
       suppressed_now
FROM checked
