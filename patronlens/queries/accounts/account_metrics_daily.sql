-- uses: flat_events
WITH dated AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, event_ms // 3600000) AS hour_events
    FROM flat_events
    WHERE event_ms > 0 AND age_ms >= 0
)
SELECT d.account_id, DATE '1970-01-01' + d.day::INT AS event_date,
       count(*) FILTER (e.day = d.day) AS event_count,
       max(hour_events) FILTER (e.day = d.day) AS peak_hour_events,
       count(*) FILTER (e.day = d.day AND event_type = 'email_opened') AS sends,
       count(DISTINCT customer_id) AS active_customers_7d,
       coalesce(fsum(amount) FILTER (event_type = 'purchase_made'), 0) AS revenue_7d
FROM (SELECT DISTINCT account_id, day FROM dated) d
JOIN dated e ON e.account_id = d.account_id AND e.day BETWEEN d.day - 6 AND d.day
GROUP BY d.account_id, d.day
