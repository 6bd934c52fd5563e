-- uses: current_counters
-- Each profile's current metrics as whole millionths. With those, (2 * n + sign(n) * d) // (2 * d) is n / d
-- rounded half-up without any floating-point step.
SELECT account_id, customer_id,
       map(list(metric_name), list((metric_value::DECIMAL(28, 6) * 1000000)::HUGEINT)) AS m
FROM current_counters
GROUP BY ALL
