-- uses: flat_events
WITH hours AS (
    SELECT account_id, customer_id, floor((event_ms - day * 86400000) / 3600000)::INT AS hour_of_day,
           count(*) FILTER (event_type = 'email_opened') AS opens
    FROM flat_events
    WHERE age_ms >= 0
    GROUP BY ALL
)
SELECT account_id, customer_id,
       if(max(opens) > 0, first(hour_of_day ORDER BY opens DESC, hour_of_day), 12) AS preferred_send_hour,
       max(opens) AS opens_in_hour, sum(opens)::BIGINT AS total_opens
FROM hours
GROUP BY ALL
