-- uses: flat_events
SELECT account_id, customer_id, count(*) AS purchase_count, sum(amount::DECIMAL(28, 6))::DOUBLE AS spend,
       DATE '2025-06-30' - epoch_ms(max(event_ms))::DATE AS days_since_last_purchase
FROM flat_events
WHERE event_type = 'purchase_made' AND age_ms / 86400000 BETWEEN 0 AND 365
GROUP BY ALL
HAVING spend > 2000 AND days_since_last_purchase > 60
