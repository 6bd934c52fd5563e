-- uses: distinct_decisions, current_rewards
WITH outcomes AS (
    SELECT account_id, customer_id, event_type AS kind, event_ms AS at_ms
    FROM customer_events
    WHERE event_type IN ('purchase_made', 'email_opened')
    UNION ALL
    SELECT account_id, customer_id, metric_name, epoch_ms(computed_at)
    FROM customer_counters
    WHERE metric_name = 'unsubscribed_count'
), counted AS (
    SELECT d.*, count(*) FILTER (kind = 'purchase_made') AS purchases, count(*) FILTER (kind = 'email_opened') AS opens,
           count(*) FILTER (kind = 'unsubscribed_count') > 0 AS unsubscribed
    FROM distinct_decisions d
    LEFT JOIN outcomes o
        ON o.account_id = d.account_id AND o.customer_id = d.customer_id AND at_ms > epoch_ms(decided_at)
        AND at_ms <= epoch_ms(least(decided_at + INTERVAL 72 HOUR, TIMESTAMP '2025-06-30 18:00:00'))
    GROUP BY ALL
)
SELECT c.*,
       CASE WHEN unsubscribed THEN -0.5 WHEN purchases > 0 THEN 1 WHEN opens > 0 THEN 0.1 ELSE 0 END::DOUBLE AS reward,
       r.reward AS logged_reward
FROM counted c LEFT JOIN current_rewards r USING (account_id, customer_id, arm_chosen, decided_at)
