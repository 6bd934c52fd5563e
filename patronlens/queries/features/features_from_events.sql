-- uses: flat_events, purchase_history_metrics
WITH counted AS (
    SELECT account_id, customer_id,
           count(*) FILTER (event_type = 'email_opened' AND days_old <= 7) AS opened_7d,
           count(*) FILTER (event_type = 'email_opened' AND days_old <= 30) AS opened_30d,
           greatest(1, count(*) FILTER (event_type IN ('email_opened', 'link_clicked') AND days_old <= 7)) AS sent_7d,
           greatest(1, count(*) FILTER (event_type IN ('email_opened', 'link_clicked') AND days_old <= 30)) AS sent_30d,
           count(*) FILTER (event_type = 'purchase_made' AND days_old <= 30) AS purchases,
           coalesce(sum((amount::DECIMAL(28, 6) * 1000000)::HUGEINT)
               FILTER (event_type = 'purchase_made' AND days_old <= 30), 0) AS spend,
           count(*) FILTER (event_type = 'cart_abandoned' AND days_old <= 30) AS carts,
           bool_or(event_type IN ('email_opened', 'page_viewed') AND days_old <= 7) AS engaged
    FROM (SELECT *, age_ms / 86400000 AS days_old FROM flat_events WHERE age_ms >= 0)
    GROUP BY ALL
), priced AS (
    SELECT * RENAME (days_since_last_purchase AS days),
           if(purchases > 0, (2 * spend + sign(spend) * purchases * 10000) // (2 * purchases * 10000), 0) AS order_cents
    FROM counted JOIN purchase_history_metrics USING (account_id, customer_id)
)
SELECT account_id, customer_id,
       ((20000 * opened_7d + sent_7d) // (2 * sent_7d)) / 10000 AS email_open_rate_7d,
       ((20000 * opened_30d + sent_30d) // (2 * sent_30d)) / 10000 AS email_open_rate_30d,
       purchases AS purchase_count_30d,
       days AS days_since_last_purchase,
       order_cents / 100 AS avg_order_value,
       carts::DOUBLE AS cart_abandon_rate_30d,
       CASE
           WHEN days = 999 THEN if(engaged, 'new', 'churned')
           WHEN days <= 30 THEN 'active'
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
       if(total_purchases > 0, (20000 * purchases_with_campaign_id + total_purchases) // (2 * total_purchases), 0)
           / 10000 AS discount_sensitivity
FROM priced
