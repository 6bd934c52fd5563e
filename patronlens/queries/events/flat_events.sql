-- Events with their properties as columns, and their age in milliseconds at the as-of time.
SELECT * EXCLUDE (properties), unnest(properties),
       epoch_ms(TIMESTAMP '2025-06-30 18:00:00')::HUGEINT - event_ms AS age_ms,
       floor(event_ms / 86400000)::BIGINT AS day
FROM customer_events
