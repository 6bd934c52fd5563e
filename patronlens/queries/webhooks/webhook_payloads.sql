-- uses: screened_deliveries
SELECT *, is_unsigned OR hmac_verified AS accepted, shop_domain AS account_id,
       coalesce(nullif(doc ->> '$.customer.id', '0'), nullif(doc ->> 'contact_email', ''), nullif(doc ->> 'email', ''))
           AS named_customer,
       coalesce(named_customer, 'order_' || coalesce(doc ->> 'id', 'unknown')) AS customer_id,
       CASE WHEN regexp_matches(doc ->> 'created_at', '^\d{4}-\d\d-\d\dT.*(Z|[+-]\d\d(:?\d\d)?)$')
           THEN epoch_us(try_cast(doc ->> 'created_at' AS TIMESTAMPTZ)) // 1000 END AS event_ms,
       if(isfinite(try_cast(doc ->> 'total_price' AS DOUBLE)), try_cast(doc ->> 'total_price' AS DOUBLE), NULL)
           AS total,
       CASE topic
           WHEN 'checkouts/create' THEN coalesce(nullif(doc ->> 'token', ''), doc ->> 'id')
           WHEN 'orders/create' THEN doc ->> 'checkout_token'
       END AS checkout_token
FROM screened_deliveries
WHERE doc IS NOT NULL
