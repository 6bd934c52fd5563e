WITH goals AS (
    SELECT campaign_id, lower(goal) AS text,
           regexp_replace(text, '[\t\x0B\f\r\x{85}\p{Z}]', ' ', 'g') AS spaced,
           try_cast(regexp_extract(spaced, '(?:last|past|within)\s+([0-9]+)\s+day', 1) AS BIGINT) AS days,
           list_filter(
               ['high_engagers', 'recent_purchasers', 'at_risk', 'active_browsers', 'cart_abandoners', 'vip_lapsed',
                'discount_sensitive'],
               lambda name: regexp_matches(lower(goal), replace(name, '_', '[_ -]'))
           ) AS named
    FROM campaigns
), intents AS (
    SELECT campaign_id,
           CASE
               WHEN regexp_matches(text, 'win-back|win back|re-engage|reengage|lapsed') THEN 'win_back'
               WHEN regexp_matches(text, 'upsell|cross-sell|upgrade') THEN 'upsell'
               WHEN regexp_matches(text, 'retain|churn|at risk|at-risk') THEN 'retention'
               WHEN regexp_matches(text, 'cart abandon|abandoned cart') THEN 'cart_recovery'
               ELSE 'engagement'
           END AS objective,
           CASE
               WHEN len(named) > 0 THEN named
               WHEN objective = 'win_back' THEN ['at_risk', 'vip_lapsed']
               WHEN objective = 'retention' THEN ['at_risk']
               WHEN objective = 'cart_recovery' THEN ['cart_abandoners']
               ELSE []
           END AS target_segments,
           CASE
               WHEN regexp_matches(spaced,
                   '(skip|exclude|don''?t\s+(send|contact|message))\s+[^\n]*(contacted|messaged|sent)')
                   THEN coalesce(days, 7)
               WHEN regexp_matches(text, 'skip|exclude|don''t') THEN days
           END AS exclusion_days,
           contains(text, 'vip') AND regexp_matches(text, '(don''t|no|skip) discount') AS exclude_vip,
           regexp_matches(text, '(skip|exclude) recent purchaser') AS exclude_recent_purchasers
    FROM goals
)
SELECT *, concat_ws(', ',
           objective || ' campaign for '
               || if(len(target_segments) = 0, 'no particular segment', array_to_string(target_segments, ' and ')),
           if(exclusion_days > 0, 'leaving out anyone contacted within ' || exclusion_days || ' day(s)', NULL),
           if(exclude_recent_purchasers, 'leaving out recent purchasers', NULL),
           if(exclude_vip, 'with no discounts for VIPs', NULL)
       ) AS summary
FROM intents
