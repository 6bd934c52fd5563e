WITH evaluations AS (
    SELECT account_id, customer_id, segment_name, evaluated_at, max(in_segment) = 1 AS member
    FROM segment_membership
    GROUP BY ALL
), runs AS (
    SELECT *, count(*) FILTER (NOT member) OVER history AS run, lead(evaluated_at) OVER history AS next_at
    FROM evaluations
    WINDOW history AS (PARTITION BY account_id, customer_id, segment_name ORDER BY evaluated_at)
)
SELECT account_id, customer_id, segment_name, min(evaluated_at) AS entered_at,
       if(count(next_at) = count(*), max(next_at), NULL) AS exited_at, count(*) AS evaluations
FROM runs
WHERE member
GROUP BY account_id, customer_id, segment_name, run
