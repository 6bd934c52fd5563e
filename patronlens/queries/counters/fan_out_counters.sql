-- uses: flat_events, counter_windows
WITH hits AS (SELECT * FROM flat_events JOIN counter_windows ON age_ms BETWEEN 0 AND span_ms)
SELECT account_id, customer_id, metric_name, fsum(added) AS metric_value
FROM (
    SELECT account_id, customer_id,
           unnest([event_type, 'total_events', event_type || '_campaign_' || nullif(campaign_id, ''),
                   event_type || '_category_' || nullif(product_category, ''), 'purchase_amount'])
               || '_' || name AS metric_name,
           unnest([1, 1, 1, 1, if(event_type = 'purchase_made', amount, NULL)]) AS added
    FROM hits
)
WHERE metric_name IS NOT NULL AND added IS NOT NULL
GROUP BY ALL
