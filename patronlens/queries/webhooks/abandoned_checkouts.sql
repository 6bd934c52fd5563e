-- uses: webhook_payloads
WITH known AS (
    SELECT * FROM webhook_payloads WHERE received_at <= TIMESTAMP '2025-06-30 18:00:00' AND checkout_token IS NOT NULL
)
SELECT checkout_token, delivery_id, account_id, total AS amount, received_at + INTERVAL 1 HOUR AS deadline, ordered_at,
       CASE
           WHEN ordered_at <= deadline THEN 'completed'
           WHEN deadline <= TIMESTAMP '2025-06-30 18:00:00' THEN 'abandoned'
           ELSE 'pending'
       END AS status
FROM known
LEFT JOIN (
    SELECT checkout_token, min(received_at) AS ordered_at FROM known WHERE topic = 'orders/create' GROUP BY ALL
) USING (checkout_token)
WHERE topic = 'checkouts/create'
QUALIFY row_number() OVER (PARTITION BY checkout_token ORDER BY received_at, delivery_id) = 1
