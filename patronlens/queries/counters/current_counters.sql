SELECT *, count(*) OVER (PARTITION BY account_id, customer_id, metric_name) AS versions
FROM customer_counters
QUALIFY row_number() OVER (
    PARTITION BY account_id, customer_id, metric_name ORDER BY computed_at DESC, metric_value DESC
) = 1
