-- uses: webhook_payloads
SELECT row_number() OVER (ORDER BY received_at DESC, delivery_id DESC)::INT AS row_no,
       delivery_id, topic, shop_domain, received_at,
       CASE topic WHEN 'orders/create' THEN doc ->> 'id' WHEN 'checkouts/create' THEN doc ->> 'token' END
           AS reference_id,
       if(topic IN ('orders/create', 'checkouts/create'), doc ->> 'total_price', NULL) AS total_price,
       if(topic = 'orders/create', len(doc -> '$.line_items[*]'), NULL)::INT AS item_count,
       if(topic IN ('orders/create', 'checkouts/create'), doc ->> '$.customer.id', NULL) AS customer_id
FROM webhook_payloads
WHERE accepted
QUALIFY row_no <= 100
