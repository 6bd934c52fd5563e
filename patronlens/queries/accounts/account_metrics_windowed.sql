-- uses: flat_events
UNPIVOT (
    SELECT account_id, count(*) FILTER (age_ms BETWEEN 0 AND 3600000)::DOUBLE AS events_per_hour,
           count(*) FILTER (event_type = 'email_opened' AND age_ms BETWEEN 0 AND 18 * 3600000)::DOUBLE AS sends_today,
           count(DISTINCT customer_id) FILTER (age_ms BETWEEN 0 AND 7 * 86400000)::DOUBLE AS active_customers_7d,
           coalesce(
               fsum(amount) FILTER (event_type = 'purchase_made' AND age_ms BETWEEN 0 AND 7 * 86400000), 0
           ) AS revenue_7d
    FROM flat_events
    GROUP BY account_id
) ON COLUMNS(* EXCLUDE (account_id)) INTO NAME metric_name VALUE metric_value
