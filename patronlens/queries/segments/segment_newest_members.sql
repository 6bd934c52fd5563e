-- uses: current_membership
SELECT segment_name,
       row_number() OVER (PARTITION BY segment_name ORDER BY evaluated_at DESC, account_id, customer_id)::INT AS row_no,
       account_id, customer_id, evaluated_at
FROM current_membership
WHERE in_segment = 1
QUALIFY row_no <= 100
