-- uses: webhook_payloads
WITH items AS (
    SELECT *, unnest(if(len(doc -> '$.line_items[*]') > 0, range(len(doc -> '$.line_items[*]')), [NULL])) AS item_no,
           unnest(doc -> '$.line_items[*]') AS item
    FROM webhook_payloads
    WHERE topic = 'orders/create'
), priced AS (
    SELECT *, try_cast(item ->> 'price' AS DOUBLE) AS price,
           list_concat(string_split(string_split(doc ->> 'referring_site', '?')[-1], '&'),
                       string_split(string_split(doc ->> 'landing_site', '?')[-1], '&')) AS pieces
    FROM items
)
SELECT delivery_id, concat_ws('_', coalesce(doc ->> 'id', 'delivery_' || delivery_id), item_no) AS event_id,
       account_id, customer_id, event_ms,
       list_filter(pieces, lambda piece: starts_with(piece, 'utm_campaign='))[1][14:] AS campaign_id,
       item ->> 'product_id' AS product_id, nullif(item ->> 'product_type', '') AS product_category,
       CASE
           WHEN item_no IS NULL THEN total
           WHEN isfinite(price) AND price <> 0 THEN price * coalesce((item ->> 'quantity')::BIGINT, 1)
       END AS amount
FROM priced
