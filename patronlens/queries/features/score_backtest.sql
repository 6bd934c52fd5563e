-- uses: flat_events
WITH dated AS (
    SELECT *, (age_ms - days_back * 86400000) / 86400000 AS days_old, event_type = 'purchase_made' AS bought
    FROM (SELECT *, unnest([30, 60, 90])::BIGINT AS days_back FROM flat_events)
), counted AS (
    SELECT account_id, days_back,
           count(*) FILTER (event_type = 'email_opened' AND days_old BETWEEN 0 AND 7) AS opened,
           count(*) FILTER (event_type IN ('email_opened', 'link_clicked') AND days_old BETWEEN 0 AND 7) AS sent,
           count(*) FILTER (bought AND days_old BETWEEN 0 AND 30) AS purchases,
           coalesce(sum((amount::DECIMAL(28, 6) * 1000000)::HUGEINT) FILTER (bought AND days_old BETWEEN 0 AND 30), 0)
               AS spend,
           coalesce(DATE '2025-06-30' - DATE '1970-01-01' - days_back - max(day) FILTER (bought AND days_old >= 0), 999)
               AS days,
           bool_or(bought AND days_old < 0 AND days_old >= -30) AS is_buyer,
           sum(amount::DECIMAL(28, 6)) FILTER (bought AND days_old < 0 AND days_old >= -30) AS later_spend
    FROM dated
    GROUP BY account_id, customer_id, days_back
    HAVING max(days_old) >= 0
), scored AS (
    SELECT *, purchases * if(purchases > 0, (2 * spend + sign(spend) * purchases * 10000) // (2 * purchases * 10000), 0)
               AS cents,
           CASE WHEN cents > 200000 THEN 'vip' WHEN cents > 50000 THEN 'high' WHEN cents >= 5000 THEN 'medium' ELSE 'low' END
               AS clv_tier,
           if(days > 90, 40, 0) + if(days > 180, 30, 0) + if(sent = 0 OR (20000 * opened + sent) // (2 * sent) < 1000, 20, 0)
               AS risk_percent
    FROM counted
), ranking AS (
    SELECT account_id, days_back, avg((sign(lost.risk_percent - kept.risk_percent) + 1) / 2) AS churn_auc
    FROM scored lost JOIN scored kept USING (account_id, days_back)
    WHERE kept.is_buyer AND NOT lost.is_buyer
    GROUP BY ALL
)
SELECT account_id, TIMESTAMP '2025-06-30 18:00:00' - to_days(days_back) AS scored_at, clv_tier, risk_percent,
       count(*) AS customers, count(*) FILTER (is_buyer) AS buyers, avg((NOT is_buyer)::INT) AS churn_rate,
       coalesce(sum(later_spend), 0)::DOUBLE AS revenue, any_value(churn_auc) AS churn_auc
FROM scored LEFT JOIN ranking USING (account_id, days_back)
GROUP BY ALL
