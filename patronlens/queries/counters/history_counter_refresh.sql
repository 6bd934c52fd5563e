-- uses: purchase_history_metrics, preferred_send_hour
SELECT account_id, customer_id,
       unnest(['total_purchases', 'purchases_with_campaign_id', 'days_since_last_purchase', 'preferred_send_hour'])
           AS metric_name,
       unnest([total_purchases, purchases_with_campaign_id, days_since_last_purchase, h.preferred_send_hour])::DOUBLE
           AS metric_value,
       TIMESTAMP '2025-06-30 18:00:00' AS computed_at
FROM purchase_history_metrics JOIN preferred_send_hour h USING (account_id, customer_id)
