-- uses: live_profiles
WITH inputs AS (
    SELECT account_id, customer_id, coalesce(email_open_rate_7d, 0.2) AS opens, coalesce(avg_order_value, 0) AS aov,
           coalesce(cart_abandon_rate_30d, 0) AS carts, coalesce(purchase_count_30d, 0) AS buys,
           coalesce(clv_tier IN ('high', 'vip'), false) AS top_tier,
           0.02 + 0.03 * (1 - coalesce(churn_risk_score, 0.5)) AS b,
           unnest(['email_no_offer', 'email_10pct_discount', 'email_free_shipping', 'sms_nudge', 'no_send']) AS arm
    FROM live_profiles
)
SELECT account_id, customer_id, arm,
       CASE arm
           WHEN 'email_no_offer' THEN CASE
               WHEN opens > 0.7 AND buys > 0 THEN b + 0.11 WHEN opens > 0.5 AND buys > 0 THEN b + 0.08
               WHEN opens > 0.5 THEN b + 0.06 ELSE b * 0.4 END
           WHEN 'email_10pct_discount' THEN CASE
               WHEN opens < 0.2 THEN b * 0.5 WHEN opens < 0.5 THEN b + 0.02 WHEN aov < 150 THEN b + 0.06
               WHEN top_tier THEN b + 0.03 ELSE b + 0.04 END
           WHEN 'email_free_shipping' THEN b + CASE WHEN carts > 4 THEN 0.12 WHEN carts > 2 THEN 0.06 ELSE 0.02 END
           WHEN 'sms_nudge' THEN b + CASE WHEN opens < 0.2 THEN 0.18 WHEN opens < 0.4 THEN 0.10 ELSE 0.01 END
           ELSE 0
       END AS probability,
       arm IN ('email_10pct_discount', 'email_free_shipping') AND (top_tier OR aov > 250) AS unnecessary_discount
FROM inputs
