-- uses: flat_events
SELECT event_id, account_id, customer_id, event_type,
       CASE WHEN event_ms BETWEEN 1 AND 253402300799999 THEN epoch_ms(event_ms) END AS event_time,
       nullif(campaign_id, '') AS campaign_id, nullif(product_id, '') AS product_id,
       nullif(product_category, '') AS product_category, amount, nullif(email_subject, '') AS email_subject,
       CASE
           WHEN '' IN (event_id, customer_id, account_id) THEN 'missing_id'
           WHEN event_type NOT IN ('email_opened', 'link_clicked', 'purchase_made', 'page_viewed', 'cart_abandoned')
               THEN 'unknown_type'
           WHEN event_time IS NULL THEN 'bad_time'
           WHEN contains(customer_id, ':') AND regexp_replace(customer_id, ':[^:]*$', '') <> account_id
               THEN 'account_mismatch'
       END AS error
FROM flat_events
