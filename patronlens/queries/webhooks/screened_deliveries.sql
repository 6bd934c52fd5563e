-- Deliveries with the outcome of the HMAC check, and their body as JSON if it is an object.
WITH pads AS (
    SELECT list_transform([54, 92], lambda pad: unhex(array_to_string(list_transform(
               range(1, 65), lambda i: printf('%02x', xor(ascii('made-up-webhook-secret'[i]), pad))
           ), ''))) AS pad
)
SELECT delivery_id, coalesce(topic, 'unknown') AS topic, coalesce(shop_domain, 'unknown') AS shop_domain, received_at,
       CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body::JSON, NULL) END AS doc,
       coalesce(signature = base64(unhex(sha256(
           (SELECT pad[2] FROM pads) || unhex(sha256((SELECT pad[1] FROM pads) || encode(body)))
       ))), false) AS hmac_verified,
       coalesce(signature, '') = '' AS is_unsigned
FROM webhook_deliveries
