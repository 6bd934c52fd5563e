-- uses: metric_millionths
WITH inputs AS (
    SELECT *,
           coalesce(m['email_opened_7d'], 0) AS opened_7d,
           coalesce(m['email_opened_30d'], 0) AS opened_30d,
           greatest(1000000, coalesce(m['emails_sent_7d'], opened_7d + coalesce(m['link_clicked_7d'], 0)))
               AS sent_7d,
           greatest(1000000, coalesce(m['emails_sent_30d'], opened_30d + coalesce(m['link_clicked_30d'], 0)))
               AS sent_30d,
           coalesce(m['purchase_made_30d'] // 1000000, 0)::BIGINT AS purchases,
           coalesce(m['days_since_last_purchase'] // 1000000, 999)::BIGINT AS days,
           coalesce(m['purchase_amount_30d'], 0) AS spend,
           coalesce(m['purchases_with_campaign_id'], 0) AS from_campaigns,
           m['total_purchases'] AS all_purchases,
           opened_7d > 0 OR coalesce(m['page_viewed_7d'], 0) > 0 AS engaged
    FROM metric_millionths
), priced AS (
    SELECT *,
           if(purchases > 0, (2 * spend + sign(spend) * purchases * 10000) // (2 * purchases * 10000), 0) AS order_cents
    FROM inputs
)
SELECT account_id, customer_id,
       ((20000 * opened_7d + sign(opened_7d) * sent_7d) // (2 * sent_7d)) / 10000 AS email_open_rate_7d,
       ((20000 * opened_30d + sign(opened_30d) * sent_30d) // (2 * sent_30d)) / 10000 AS email_open_rate_30d,
       purchases AS purchase_count_30d,
       days AS days_since_last_purchase,
       order_cents / 100 AS avg_order_value,
       round(coalesce(m['cart_abandoned_30d'], 0) / 100) / 10000 AS cart_abandon_rate_30d,
       least(23, greatest(0, coalesce(m['preferred_send_hour'] // 1000000, 12)))::INT AS preferred_send_hour,
       CASE
           WHEN days = 999 THEN if(engaged, 'new', 'churned')
           WHEN days <= 30 OR purchases > 0 THEN 'active'
           WHEN days <= 90 AND engaged THEN 'at_risk'
           WHEN days <= 180 THEN 'lapsed'
           ELSE 'churned'
       END AS lifecycle_state,
       CASE
           WHEN purchases * order_cents > 200000 THEN 'vip'
           WHEN purchases * order_cents > 50000 THEN 'high'
           WHEN purchases * order_cents >= 5000 THEN 'medium'
           ELSE 'low'
       END AS clv_tier,
       (if(days > 90, 4, 0) + if(days > 180, 3, 0) + if(email_open_rate_7d < 0.1, 2, 0)) / 10 AS churn_risk_score,
       if(all_purchases > 0,
          least(10000, (20000 * from_campaigns + sign(from_campaigns) * all_purchases) // (2 * all_purchases)),
          0) / 10000 AS discount_sensitivity
FROM priced
