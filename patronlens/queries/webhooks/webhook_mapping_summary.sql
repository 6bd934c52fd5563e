-- uses: webhook_payloads, webhook_field_mapping
SELECT topic, field_name, status, count(*) AS deliveries, count(*) / max(in_topic) AS share,
       min(recency) = 1 AS is_latest
FROM webhook_field_mapping
JOIN (
    SELECT delivery_id, topic, count(*) OVER (PARTITION BY topic) AS in_topic,
           row_number() OVER (PARTITION BY topic ORDER BY received_at DESC, delivery_id DESC) AS recency
    FROM webhook_payloads
) USING (delivery_id)
GROUP BY topic, field_name, status
