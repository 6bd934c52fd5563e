-- uses: flat_events
WITH opened AS (
    SELECT *, min(event_ms) FILTER (event_type = 'email_opened')
               OVER (PARTITION BY account_id, campaign_id, customer_id) AS opened_ms
    FROM flat_events
    WHERE age_ms >= 0 AND campaign_id <> ''
), clicked AS (
    SELECT *, min(event_ms) FILTER (event_type = 'link_clicked' AND event_ms >= opened_ms)
               OVER (PARTITION BY account_id, campaign_id, customer_id) AS clicked_ms
    FROM opened
)
SELECT account_id, campaign_id,
       count(*) FILTER (event_type = 'email_opened') AS opens,
       count(*) FILTER (event_type = 'link_clicked') AS clicks,
       count(*) FILTER (event_type = 'purchase_made') AS purchases,
       coalesce(fsum(amount) FILTER (event_type = 'purchase_made'), 0) AS revenue,
       count(DISTINCT customer_id) FILTER (opened_ms IS NOT NULL) AS openers,
       count(DISTINCT customer_id) FILTER (clicked_ms IS NOT NULL) AS clickers,
       count(DISTINCT customer_id) FILTER (event_type = 'purchase_made' AND event_ms >= clicked_ms) AS buyers
FROM clicked
GROUP BY account_id, campaign_id
