SELECT *, dense_rank() OVER (PARTITION BY account_id ORDER BY metric_name)::INT AS metric_no
FROM account_metrics
QUALIFY row_number() OVER (PARTITION BY account_id, metric_name ORDER BY computed_at DESC, metric_value DESC) = 1
