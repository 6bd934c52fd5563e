-- uses: current_counters, fan_out_counters
SELECT account_id, customer_id, metric_name,
       CASE change_kind WHEN 'kept' THEN stored_value WHEN 'reset' THEN 0 ELSE fresh_value END AS metric_value,
       CASE change_kind WHEN 'kept' THEN computed_at ELSE TIMESTAMP '2025-06-30 18:00:00' END AS computed_at,
       change_kind
FROM (
    SELECT account_id, customer_id, metric_name, s.metric_value AS stored_value, f.metric_value AS fresh_value,
           computed_at,
           CASE
               WHEN stored_value IS NULL THEN 'inserted'
               WHEN fresh_value IS NOT NULL THEN 'replaced'
               WHEN regexp_matches(metric_name, '_(1h|24h|3d|7d|30d)$')
                   AND NOT starts_with(metric_name, 'emails_sent_') THEN 'reset'
               ELSE 'kept'
           END AS change_kind
    FROM current_counters s
    FULL JOIN fan_out_counters f USING (account_id, customer_id, metric_name)
)
