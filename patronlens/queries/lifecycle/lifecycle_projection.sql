-- uses: weekly_states, lifecycle_transitions
WITH RECURSIVE states AS (
    SELECT DISTINCT account_id, unnest(['new', 'active', 'at_risk', 'lapsed', 'churned']) AS state
    FROM weekly_states
), rates AS (
    SELECT a.account_id, a.state AS from_state, b.state AS to_state,
           if(count(t.rate) OVER (PARTITION BY a.account_id, a.state) = 0,
              (a.state = b.state)::DOUBLE, coalesce(t.rate, 0)) AS rate
    FROM states a
    JOIN states b ON b.account_id = a.account_id
    LEFT JOIN lifecycle_transitions t
        ON t.account_id = a.account_id AND t.from_state = a.state AND t.to_state = b.state
), projected AS (
    SELECT account_id, 0 AS week_no, state AS lifecycle_state,
           count(*) FILTER (weeks_back = 0)::DOUBLE AS expected_customers
    FROM states LEFT JOIN weekly_states USING (account_id, state)
    GROUP BY account_id, state
    UNION ALL
    SELECT p.account_id, p.week_no + 1, r.to_state, sum(p.expected_customers * r.rate)
    FROM projected p JOIN rates r ON r.account_id = p.account_id AND r.from_state = p.lifecycle_state
    WHERE p.week_no < 13
    GROUP BY ALL
)
SELECT * FROM projected
