-- uses: current_counters
SELECT account_id, customer_id,
       map(list(metric_name ORDER BY metric_name), list(metric_value ORDER BY metric_name)) AS metrics,
       count(*) AS metric_count, max(computed_at) AS last_computed_at
FROM current_counters
GROUP BY ALL
