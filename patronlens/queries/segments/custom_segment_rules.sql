-- uses: customer_metric_map
SELECT account_id, customer_id, flag.key AS segment_name, (flag.value IS TRUE)::INT AS in_segment
FROM (
    SELECT account_id, customer_id, unnest(map_entries(MAP {
        'window_shoppers': metrics['page_viewed_30d'] >= 10 AND (metrics['purchase_made_30d'] >= 1) IS NOT TRUE,
        'big_spenders': metrics['purchase_amount_30d'] > 500 OR metrics['clv_tier'] >= 3,
        'campaign_fans': len(list_filter(
            map_entries(metrics),
            lambda m: starts_with(m.key, 'email_opened_campaign_') AND ends_with(m.key, '_30d') AND m.value >= 2
        )) > 0,
        'lamp_browsers': metrics['page_viewed_category_lamps_30d'] >= 2
    })) AS flag
    FROM customer_metric_map
)
