-- uses: flat_events
SELECT DISTINCT account_id, customer_id, event_ms,
       count(*) OVER (timeline RANGE 3600000 PRECEDING) AS total_events_1h,
       count(*) OVER (timeline RANGE 86400000 PRECEDING) AS total_events_24h,
       count(*) OVER (timeline RANGE 259200000 PRECEDING) AS total_events_3d,
       count(*) OVER (timeline RANGE 604800000 PRECEDING) AS total_events_7d,
       count(*) OVER (timeline RANGE 2592000000 PRECEDING) AS total_events_30d,
       coalesce(
           sum(amount::DECIMAL(28, 6)) FILTER (event_type = 'purchase_made')
               OVER (timeline RANGE 2592000000 PRECEDING),
           0
       )::DOUBLE AS purchase_amount_30d
FROM flat_events
WINDOW timeline AS (PARTITION BY account_id, customer_id ORDER BY event_ms)
