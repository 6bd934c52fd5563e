SELECT *
FROM segment_membership
QUALIFY row_number() OVER (
    PARTITION BY account_id, customer_id, segment_name ORDER BY evaluated_at DESC, in_segment DESC
) = 1
