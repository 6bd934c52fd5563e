-- uses: screened_deliveries
SELECT delivery_id, topic, shop_domain, received_at,
       CASE
           WHEN NOT (is_unsigned OR hmac_verified) THEN 'bad_signature'
           WHEN doc IS NULL THEN 'invalid_json'
           ELSE 'accepted'
       END AS verdict,
       hmac_verified
FROM screened_deliveries
