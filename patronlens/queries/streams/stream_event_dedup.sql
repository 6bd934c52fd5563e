-- uses: flat_events
SELECT event_id, account_id, customer_id, event_type, event_ms, amount, arrived_at
FROM flat_events
WHERE event_id <> '' AND epoch_us(arrived_at - INTERVAL 30 DAY) <= event_ms::HUGEINT * 1000
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY arrived_at, event_ms, amount NULLS FIRST, account_id, customer_id, event_type
) = 1
