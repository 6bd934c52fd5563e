-- uses: current_membership, normalised_decisions, expected_conversion
SELECT *
FROM (
    SELECT account_id, customer_id, unnest(['uniform', 'per_customer']) AS policy,
           unnest(['email_10pct_discount', arm_chosen]) AS arm
    FROM normalised_decisions JOIN current_membership USING (account_id, customer_id)
    WHERE segment_name = 'at_risk' AND in_segment = 1
)
JOIN expected_conversion USING (account_id, customer_id, arm)
