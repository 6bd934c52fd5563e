-- uses: customer_metric_map
SELECT account_id, customer_id, flag.key AS segment_name, (flag.value IS TRUE)::INT AS in_segment,
       TIMESTAMP '2025-06-30 18:00:00' AS evaluated_at
FROM (
    SELECT account_id, customer_id, unnest(map_entries(MAP {
        'high_engagers': metrics['email_opened_7d'] >= 3 OR metrics['link_clicked_7d'] >= 2,
        'recent_purchasers': metrics['purchase_made_7d'] >= 1,
        'at_risk': metrics['days_since_last_purchase'] > 30 AND (metrics['purchase_made_30d'] >= 1) IS NOT TRUE,
        'active_browsers': metrics['page_viewed_7d'] >= 5,
        'cart_abandoners': metrics['cart_abandoned_3d'] >= 1,
        'vip_lapsed': metrics['clv_tier'] = 4 AND metrics['days_since_last_purchase'] > 60,
        'discount_sensitive': metrics['discount_sensitivity'] >= 0.6
    })) AS flag
    FROM customer_metric_map
)
