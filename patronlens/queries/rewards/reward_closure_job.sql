-- uses: pending_decisions, reward_attribution
SELECT account_id, customer_id, arm_chosen, decided_at, reward, TIMESTAMP '2025-06-30 18:00:00' AS logged_at
FROM pending_decisions JOIN reward_attribution USING (account_id, customer_id, arm_chosen, decided_at)
WHERE status = 'due'
