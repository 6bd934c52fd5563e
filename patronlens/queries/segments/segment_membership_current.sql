SELECT account_id, customer_id, segment_name,
       first(in_segment ORDER BY evaluated_at DESC, in_segment DESC) AS in_segment, max(evaluated_at) AS evaluated_at
FROM segment_membership
GROUP BY account_id, customer_id, segment_name
