-- uses: webhook_payloads, webhook_mapping_summary, webhook_unmapped_fields
WITH fields AS (
    SELECT topic, field_name, bool_and(status = 'mapped') AS always,
           NOT bool_or(status IN ('mapped', 'partial')) AS never
    FROM webhook_mapping_summary
    GROUP BY ALL
)
SELECT topic, deliveries,
       ARRAY(SELECT field_name FROM fields f WHERE f.topic = t.topic AND always ORDER BY 1) AS always_mapped,
       ARRAY(SELECT field_name FROM fields f WHERE f.topic = t.topic AND never ORDER BY 1) AS never_filled,
       (SELECT count(*) FROM webhook_unmapped_fields u WHERE u.topic = t.topic) AS dropped_paths,
       ARRAY(SELECT field_path FROM webhook_unmapped_fields u WHERE u.topic = t.topic AND notable ORDER BY 1)
           AS notable_dropped_paths
FROM (SELECT topic, count(*) AS deliveries FROM webhook_payloads GROUP BY topic) t
