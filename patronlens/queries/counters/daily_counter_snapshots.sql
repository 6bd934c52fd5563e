-- uses: flat_events
WITH aged AS (
    SELECT *, (midnight * 86400000 - event_ms) / 86400000 AS days_old
    FROM (SELECT *, unnest(range(day, day + 31)) AS midnight FROM flat_events WHERE event_ms > 0 AND age_ms >= 0)
)
SELECT account_id, customer_id, DATE '1970-01-01' + midnight::INT AS snapshot_date,
       count(*) FILTER (event_type = 'email_opened' AND days_old <= 7) AS email_opened_7d,
       count(*) FILTER (event_type = 'link_clicked' AND days_old <= 7) AS link_clicked_7d,
       count(*) FILTER (event_type = 'page_viewed' AND days_old <= 7) AS page_viewed_7d,
       count(*) FILTER (event_type = 'cart_abandoned' AND days_old <= 3) AS cart_abandoned_3d,
       count(*) FILTER (event_type = 'purchase_made' AND days_old <= 7) AS purchase_made_7d,
       count(*) FILTER (event_type = 'purchase_made') AS purchase_made_30d,
       count(*) AS total_events_30d
FROM aged
WHERE days_old BETWEEN 0 AND 30 AND snapshot_date <= DATE '2025-06-30'
GROUP BY ALL
