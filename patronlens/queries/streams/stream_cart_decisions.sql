-- uses: greedy_decisions, suppression_list
WITH RECURSIVE carts AS (
    SELECT account_id, customer_id, arrived_at
    FROM customer_events ANTI JOIN suppression_list USING (account_id, customer_id)
    WHERE event_type = 'cart_abandoned'
), decided AS (
    SELECT account_id, customer_id, min(arrived_at) AS decided_at FROM carts GROUP BY ALL
    UNION ALL
    SELECT account_id, customer_id, min(arrived_at)
    FROM decided JOIN carts USING (account_id, customer_id)
    WHERE arrived_at > decided_at + INTERVAL 7 DAY
    GROUP BY ALL
), best_without_features AS (
    SELECT * FROM bandit_arms QUALIFY alpha / (alpha + beta) >= max(alpha / (alpha + beta)) OVER () - 1e-9
)
SELECT account_id, customer_id, decided_at,
       coalesce(arm_chosen, (SELECT arg_min(arm, arm_order) FROM best_without_features)) AS arm_chosen
FROM decided LEFT JOIN greedy_decisions USING (account_id, customer_id)
