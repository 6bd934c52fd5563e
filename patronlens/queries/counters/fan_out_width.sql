-- uses: flat_events, counter_windows
SELECT account_id, event_type, width, count(*) AS event_count, width * count(*) AS counter_updates
FROM (
    SELECT account_id, event_type,
           ((SELECT count(*) FROM counter_windows WHERE age_ms BETWEEN 0 AND span_ms)
               * (2 + (coalesce(campaign_id, '') <> '')::INT + (coalesce(product_category, '') <> '')::INT
                    + (event_type = 'purchase_made' AND amount IS NOT NULL)::INT))::INT AS width
    FROM flat_events
)
GROUP BY account_id, event_type, width
