-- uses: webhook_payloads
WITH objects AS (
    SELECT *, unnest(['', 'customer.', 'shipping_address.', 'billing_address.', 'line_items[].']) AS prefix,
           unnest(['$', '$.customer', '$.shipping_address', '$.billing_address', '$.line_items[0]']) AS location
    FROM webhook_payloads
), paths AS (
    SELECT DISTINCT delivery_id, topic, coalesce(doc ->> 'referring_site', '') AS site,
           prefix || unnest(json_keys(doc, location)) AS field_path
    FROM objects
)
SELECT topic, field_path, count(*) AS deliveries,
       regexp_full_match(field_path,
           'discount_codes|shipping_address|billing_address|fulfillment_status|financial_status|tags|note|tax_lines'
           || '|shipping_lines|currency|line_items\[\]\.(quantity|sku|title|variant_id|variant_title|vendor)'
           || '|customer\.(email|first_name|last_name|tags|orders_count|total_spent)') AS notable
FROM paths
WHERE field_path NOT IN ('customer.id', 'contact_email', 'email', 'created_at', 'total_price',
                         'line_items[].product_id', 'line_items[].product_type')
    AND NOT (field_path = 'referring_site' AND site <> '')
    AND NOT (field_path = 'id' AND topic = 'orders/create')
    AND NOT (field_path IN ('id', 'token') AND topic = 'checkouts/create')
GROUP BY topic, field_path
