-- uses: weekly_states
SELECT a.account_id, a.state AS from_state, b.state AS to_state, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.account_id, a.state) AS rate
FROM weekly_states a
JOIN weekly_states b
    ON b.account_id = a.account_id AND b.customer_id = a.customer_id AND b.weeks_back = a.weeks_back - 1
GROUP BY a.account_id, a.state, b.state
