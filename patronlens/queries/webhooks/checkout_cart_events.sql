-- uses: webhook_payloads
SELECT delivery_id, coalesce(checkout_token, 'delivery_' || delivery_id) AS event_id, account_id, customer_id, event_ms,
       doc ->> '$.line_items[0].product_id' AS product_id,
       nullif(doc ->> '$.line_items[0].product_type', '') AS product_category, total AS amount
FROM webhook_payloads
WHERE topic = 'checkouts/create'
