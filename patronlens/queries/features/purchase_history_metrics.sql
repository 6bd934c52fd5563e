-- uses: flat_events
SELECT account_id, customer_id,
       count(*) FILTER (event_type = 'purchase_made') AS total_purchases,
       count(*) FILTER (event_type = 'purchase_made' AND campaign_id <> '') AS purchases_with_campaign_id,
       max(event_ms) FILTER (event_type = 'purchase_made') AS last_purchase_ms,
       coalesce(
           DATE '2025-06-30' - DATE '1970-01-01' - max(day) FILTER (event_type = 'purchase_made'), 999
       ) AS days_since_last_purchase
FROM flat_events
WHERE age_ms >= 0
GROUP BY ALL
