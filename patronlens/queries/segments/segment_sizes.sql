-- uses: current_membership
SELECT *, ((2000 * member_count + total_profiles) // (2 * total_profiles)) / 10 AS percentage,
       row_number() OVER (ORDER BY member_count DESC, segment_name)::INT AS size_rank,
       CASE segment_name
           WHEN 'high_engagers' THEN 'email_opened_7d >= 3 or link_clicked_7d >= 2'
           WHEN 'recent_purchasers' THEN 'purchase_made_7d >= 1'
           WHEN 'at_risk' THEN 'days_since_last_purchase > 30 and not purchase_made_30d >= 1'
           WHEN 'active_browsers' THEN 'page_viewed_7d >= 5'
           WHEN 'cart_abandoners' THEN 'cart_abandoned_3d >= 1'
           WHEN 'vip_lapsed' THEN 'clv_tier = 4 and days_since_last_purchase > 60'
           WHEN 'discount_sensitive' THEN 'discount_sensitivity >= 0.6'
           ELSE 'Unknown condition'
       END AS rule_text
FROM (
    SELECT segment_name, count(*) FILTER (in_segment = 1) AS member_count, count(*) AS evaluated_count,
           (SELECT count(DISTINCT customer_id) FROM segment_membership) AS total_profiles
    FROM current_membership
    GROUP BY segment_name
)
