-- uses: flat_events
SELECT account_id, customer_id, event_type,
       count(*) FILTER (age_ms <= 3600000) AS count_1h,
       count(*) FILTER (age_ms <= 86400000) AS count_24h,
       count(*) FILTER (age_ms <= 3 * 86400000) AS count_3d,
       count(*) FILTER (age_ms <= 7 * 86400000) AS count_7d,
       count(*) AS count_30d
FROM flat_events
WHERE age_ms BETWEEN 1 AND 2592000000
GROUP BY ALL
