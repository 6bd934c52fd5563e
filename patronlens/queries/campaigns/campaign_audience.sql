-- uses: customer_profile_view
SELECT account_id, customer_id,
       CASE
           WHEN lifecycle_state = 'churned' THEN 'suppressed'
           WHEN last_decided_at >= TIMESTAMP '2025-06-16 18:00:00' THEN 'recent_contact'
           WHEN list_contains(segments, 'recent_purchasers') THEN 'recent_purchaser'
       END AS exclusion,
       exclusion IS NULL AS eligible
FROM customer_profile_view
WHERE list_has_any(segments, ['at_risk', 'vip_lapsed'])
