-- uses: flat_events
WITH known AS (
    SELECT account_id, customer_id, weeks_back,
           DATE '2025-06-30' - DATE '1970-01-01' - 7 * weeks_back
               - max(day) FILTER (event_type = 'purchase_made') AS days,
           bool_or(event_type IN ('email_opened', 'page_viewed') AND age_ms <= (weeks_back + 1) * 604800000) AS engaged
    FROM flat_events JOIN range(14) AS weeks(weeks_back) ON age_ms >= weeks_back * 604800000
    GROUP BY account_id, customer_id, weeks_back
)
SELECT account_id, customer_id, weeks_back,
       CASE
           WHEN days IS NULL THEN if(engaged, 'new', 'churned')
           WHEN days <= 30 THEN 'active'
           WHEN days <= 90 AND engaged THEN 'at_risk'
           WHEN days <= 180 THEN 'lapsed'
           ELSE 'churned'
       END AS state
FROM known
