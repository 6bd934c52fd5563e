-- uses: store_entries, current_membership, current_counters
SELECT (SELECT count(*) FROM store_entries WHERE starts_with(feature_key, 'customer:') AND unexpired) AS total_profiles,
       (SELECT count(DISTINCT segment_name) FROM current_membership WHERE in_segment = 1) AS active_segments,
       (SELECT count(*) FROM customer_counters WHERE computed_at > TIMESTAMP '2025-06-29 18:00:00') AS events_24h,
       (SELECT coalesce(fsum(metric_value), 0) FROM current_counters
        WHERE metric_name LIKE '%purchase%amount%' OR metric_name LIKE '%revenue%') AS revenue_7d
