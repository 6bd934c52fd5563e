-- uses: goal_intents, customer_profile_view
-- The part of a campaign run that involves no sampling: who is targeted, and who is left out why.
SELECT campaign_id, account_id, customer_id, objective,
       CASE
           WHEN lifecycle_state = 'churned' THEN 'suppressed'
           WHEN exclusion_days > 0
               AND epoch(TIMESTAMP '2025-06-30 18:00:00' - last_decided_at) / 86400 <= exclusion_days
               THEN 'recent_contact'
           WHEN exclude_recent_purchasers AND list_contains(segments, 'recent_purchasers') THEN 'recent_purchaser'
       END AS exclusion
FROM campaigns JOIN goal_intents USING (campaign_id) JOIN customer_profile_view USING (account_id)
WHERE status = 'planning' AND list_has_any(segments, target_segments || CASE
    WHEN NOT exclude_recent_purchasers OR target_segments <> ['recent_purchasers'] THEN []
    WHEN objective = 'win_back' THEN ['at_risk', 'vip_lapsed']
    WHEN objective = 'retention' THEN ['at_risk']
    WHEN objective = 'cart_recovery' THEN ['cart_abandoners']
    ELSE []
END)
