SELECT *
FROM reward_log
QUALIFY row_number() OVER (
    PARTITION BY account_id, customer_id, arm_chosen, decided_at ORDER BY logged_at DESC, reward DESC
) = 1
