-- uses: event_validation
WITH valid AS (
    SELECT *, TIMESTAMP '2025-06-30 18:00:00' - event_time AS age, event_type = 'purchase_made' AS bought
    FROM event_validation
    WHERE error IS NULL AND event_time <= TIMESTAMP '2025-06-30 18:00:00'
), profiles AS (
    SELECT account_id, customer_id,
           count(*) FILTER (event_type = 'email_opened' AND age <= INTERVAL 7 DAY) >= 3
               OR count(*) FILTER (event_type = 'link_clicked' AND age <= INTERVAL 7 DAY) >= 2 AS high_engagers,
           bool_or(bought AND age <= INTERVAL 7 DAY) AS recent_purchasers,
           coalesce(DATE '2025-06-30' - max(event_time::DATE) FILTER (bought), 999) > 30 AS at_risk,
           count(*) FILTER (event_type = 'page_viewed' AND age <= INTERVAL 7 DAY) >= 5 AS active_browsers,
           bool_or(event_type = 'cart_abandoned' AND age <= INTERVAL 3 DAY) AS cart_abandoners,
           coalesce(sum(amount) FILTER (bought AND age <= INTERVAL 30 DAY) > 2000
               AND DATE '2025-06-30' - max(event_time::DATE) FILTER (bought) > 60, false) AS vip_lapsed,
           bool_or(bought)
               AND 100000 * count(campaign_id) FILTER (bought) >= 59995 * count(*) FILTER (bought) AS discount_sensitive
    FROM valid
    GROUP BY account_id, customer_id
)
SELECT account_id, customer_id, segment_name, holds::INT AS in_segment
FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE (account_id, customer_id)) INTO NAME segment_name VALUE holds)
