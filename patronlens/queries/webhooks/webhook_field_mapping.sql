-- uses: webhook_payloads
WITH sources AS (
    SELECT *, topic IN ('orders/create', 'checkouts/create') AS known,
           nullif(doc ->> 'created_at', '') AS created_at,
           if(json_type(doc -> 'total_price') <> 'VARCHAR' AND total = 0, NULL, nullif(doc ->> 'total_price', ''))
               AS price,
           nullif(doc ->> '$.line_items[0].product_id', '0') AS product,
           nullif(doc ->> '$.line_items[0].product_type', '') AS category,
           nullif(doc ->> 'referring_site', '') AS site
    FROM webhook_payloads
), fields AS (
    SELECT delivery_id, unnest([
        ['event_id', if(known, 'mapped', NULL), if(topic = 'checkouts/create', checkout_token, doc ->> 'id'),
         'a checkout''s token, else id'],
        ['customer_id', if(named_customer IS NULL, 'partial', 'mapped'), named_customer,
         'customer.id, contact_email or email, else made from id'],
        ['account_id', 'mapped', shop_domain, 'the shop header'],
        ['event_type', if(known, 'mapped', 'unmapped'), topic, 'the topic header'],
        ['timestamp', if(created_at IS NULL, 'missing', 'mapped'), created_at, 'created_at'],
        ['properties.amount', if(price IS NULL, 'missing', 'mapped'), price, 'total_price'],
        ['properties.product_id', if(product IS NULL, 'missing', 'mapped'), product, 'the first item''s product_id'],
        ['properties.product_category', if(category IS NULL, 'missing', 'mapped'), category,
         'the first item''s product_type'],
        ['properties.campaign_id', if(site IS NULL, 'unmapped', 'partial'), site,
         'utm_campaign, if referring_site has it'],
        ['properties.email_subject', 'unmapped', NULL, 'no webhook carries it']
    ]) AS field
    FROM sources
)
SELECT delivery_id, field[1] AS field_name, field[2] AS status, field[3] AS source_value, field[4] AS note
FROM fields
WHERE status IS NOT NULL
