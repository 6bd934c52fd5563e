-- uses: flat_events
SELECT account_id, event_type, event_count, event_count / all_events AS share, customer_days,
       event_count / customer_days AS daily_rate,
       CASE event_type
           WHEN 'page_viewed' THEN 3.0 WHEN 'email_opened' THEN 0.4 WHEN 'cart_abandoned' THEN 0.15
           WHEN 'link_clicked' THEN 0.1 WHEN 'purchase_made' THEN 0.05
       END::DOUBLE AS expected_rate,
       daily_rate / expected_rate AS rate_ratio
FROM (SELECT account_id, event_type, count(*) AS event_count FROM flat_events GROUP BY ALL)
JOIN (
    SELECT account_id, count(*) AS all_events, count(DISTINCT (customer_id, day)) AS customer_days
    FROM flat_events
    GROUP BY ALL
) USING (account_id)
