-- uses: live_profiles, current_membership, flat_events
SELECT if(grouping(account) = 1, 'all', 'account') AS scope, coalesce(account, '') AS account_id,
       count(feature_key) AS total_profiles,
       count(DISTINCT segment_name) FILTER (in_segment = 1) AS active_segments,
       count(*) FILTER (age_ms BETWEEN 0 AND 86400000) AS events_24h,
       coalesce(
           fsum(amount) FILTER (event_type = 'purchase_made' AND age_ms BETWEEN 0 AND 7 * 86400000), 0
       ) AS revenue_7d
FROM (
    SELECT account_id AS account, feature_key FROM live_profiles
    UNION ALL BY NAME SELECT account_id AS account, segment_name, in_segment FROM current_membership
    UNION ALL BY NAME SELECT account_id AS account, event_type, age_ms, amount FROM flat_events
)
GROUP BY ROLLUP (account)
