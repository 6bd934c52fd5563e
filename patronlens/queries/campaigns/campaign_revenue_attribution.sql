-- uses: named_actions, flat_events
WITH sends AS (
    SELECT * FROM named_actions WHERE arm <> 'no_send'
), bought AS MATERIALIZED (
    SELECT row_number() OVER () AS purchase_no, * FROM flat_events WHERE event_type = 'purchase_made' AND age_ms >= 0
), credited AS (
    SELECT s.campaign_id, s.arm, account_id, customer_id, amount
    FROM bought JOIN sends s USING (account_id, customer_id)
    WHERE event_ms::HUGEINT * 1000 - epoch_us(scheduled_at) BETWEEN 1 AND 259200000000
    QUALIFY row_number() OVER (PARTITION BY purchase_no ORDER BY scheduled_at DESC, s.campaign_id, s.arm) = 1
)
SELECT campaign_id, arm, recipients, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers,
       coalesce(revenue, 0) AS revenue
FROM (SELECT campaign_id, arm, count(DISTINCT (account_id, customer_id)) AS recipients FROM sends GROUP BY ALL)
LEFT JOIN (
    SELECT campaign_id, arm, count(*) AS purchases, count(DISTINCT (account_id, customer_id)) AS buyers,
           fsum(amount) AS revenue
    FROM credited
    GROUP BY ALL
) USING (campaign_id, arm)
