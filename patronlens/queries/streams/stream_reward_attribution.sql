-- uses: reward_attribution
SELECT account_id, customer_id, arm_chosen, decided_at, reward
FROM reward_attribution
WHERE decided_at + INTERVAL 72 HOUR <= TIMESTAMP '2025-06-30 18:00:00'
