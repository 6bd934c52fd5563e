-- uses: webhook_landing, webhook_payloads
WITH waiting AS (
    SELECT checkout_token FROM webhook_payloads WHERE accepted AND topic = 'checkouts/create'
    EXCEPT
    SELECT checkout_token FROM webhook_payloads WHERE accepted AND topic = 'orders/create'
)
SELECT topic, count(*) FILTER (verdict = 'accepted') AS accepted, count(*) FILTER (verdict <> 'accepted') AS rejected,
       max(received_at) FILTER (verdict = 'accepted') AS last_received,
       if(topic = 'checkouts/create', (SELECT count(checkout_token) FROM waiting), 0) AS pending_checkouts
FROM webhook_landing
GROUP BY topic
