-- uses: distinct_decisions
SELECT *, decided_at + INTERVAL 72 HOUR AS window_ends_at,
       if(window_ends_at > TIMESTAMP '2025-06-30 18:00:00', 'open', 'due') AS status
FROM distinct_decisions ANTI JOIN reward_log USING (account_id, customer_id, decided_at)
