-- uses: current_counters
SELECT account_id, customer_id,
       row_number() OVER (profile ORDER BY computed_at DESC, metric_name)::INT AS row_no,
       metric_name, metric_value, computed_at, count(*) OVER profile AS total
FROM current_counters
WINDOW profile AS (PARTITION BY account_id, customer_id)
QUALIFY row_no <= 20
