-- uses: webhook_payloads, order_purchase_events, checkout_cart_events
WITH first_checkouts AS (
    SELECT delivery_id, checkout_token, received_at + INTERVAL 1 HOUR AS deadline
    FROM webhook_payloads
    WHERE accepted AND topic = 'checkouts/create' AND checkout_token IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY checkout_token ORDER BY received_at, delivery_id) = 1
), abandoned AS (
    SELECT delivery_id
    FROM first_checkouts c
    WHERE deadline <= TIMESTAMP '2025-06-30 18:00:00' AND NOT EXISTS (
        SELECT 1 FROM webhook_payloads o
        WHERE o.accepted AND o.topic = 'orders/create' AND o.checkout_token = c.checkout_token
            AND o.received_at <= c.deadline
    )
)
SELECT delivery_id, event_id, account_id, customer_id, event_type, event_ms, campaign_id, product_id,
       product_category, amount
FROM (
    SELECT *, 'purchase_made' AS event_type
    FROM order_purchase_events
    WHERE delivery_id IN (SELECT delivery_id FROM webhook_payloads WHERE accepted)
    UNION ALL BY NAME
    SELECT *, 'cart_abandoned' AS event_type FROM checkout_cart_events SEMI JOIN abandoned USING (delivery_id)
)
WHERE event_ms IS NOT NULL
