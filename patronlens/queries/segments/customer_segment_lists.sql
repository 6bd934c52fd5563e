-- uses: current_membership
SELECT account_id, customer_id,
       coalesce(list(segment_name ORDER BY segment_name) FILTER (in_segment = 1), []) AS member_of,
       coalesce(list(segment_name ORDER BY segment_name) FILTER (in_segment <> 1), []) AS not_member_of,
       max(evaluated_at) AS last_evaluated_at
FROM current_membership
GROUP BY account_id, customer_id
