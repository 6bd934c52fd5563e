-- uses: flat_events
UNPIVOT (
    SELECT account_id, count(*)::DOUBLE AS events_per_hour,
           count(*) FILTER (event_type = 'email_opened')::DOUBLE AS sends_today,
           count(DISTINCT customer_id)::DOUBLE AS active_customers_7d,
           coalesce(fsum(amount) FILTER (event_type = 'purchase_made'), 0) AS revenue_7d
    FROM flat_events
    GROUP BY account_id
) ON COLUMNS(* EXCLUDE (account_id)) INTO NAME metric_name VALUE metric_value
