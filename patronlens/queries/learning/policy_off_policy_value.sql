-- uses: current_rewards
WITH snapshots AS (
    SELECT *, json_extract(if(json_valid(feature_snapshot), feature_snapshot, '{}'), [
               'email_open_rate_7d', 'email_open_rate_30d', 'purchase_count_30d', 'days_since_last_purchase',
               'avg_order_value', 'cart_abandon_rate_30d', 'churn_risk_score', 'discount_sensitivity'
           ]) AS features
    FROM (SELECT DISTINCT * FROM decision_log)
), chances AS (
    FROM decision_propensities
    WHERE propensity > 0 AND propensity <= 1
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY account_id, customer_id, arm_chosen, decided_at)
), kept AS MATERIALIZED (
    SELECT *, row_number() OVER () AS observation
    FROM snapshots
    JOIN current_rewards USING (account_id, customer_id, arm_chosen, decided_at)
    JOIN chances USING (account_id, customer_id, arm_chosen, decided_at)
    WHERE arm_chosen IN (SELECT arm FROM bandit_arms)
        AND len([f FOR f IN features IF json_type(f) IN ('DOUBLE', 'BIGINT', 'UBIGINT')]) = 8
), options AS (
    SELECT observation, model_name, arm, arm_order,
           list_dot_product(weights, features::DOUBLE[]) + alpha / (alpha + beta) AS score
    FROM kept, candidate_models
    QUALIFY score >= max(score) OVER (PARTITION BY observation, model_name) - 1e-9
), weighed AS (
    SELECT model_name, reward, if(pick = arm_chosen, 1 / propensity, 0) AS v, coalesce(q, 0) AS q,
           unnest(['all', 'account', 'campaign']) AS scope, unnest(['', account_id, campaign_id]) AS scope_id
    FROM (SELECT observation, model_name, arg_min(arm, arm_order) AS pick FROM options GROUP BY ALL)
    JOIN kept USING (observation)
    LEFT JOIN (SELECT arm_chosen AS pick, avg(reward) AS q FROM kept GROUP BY ALL) USING (pick)
), estimates AS (
    SELECT model_name, scope, scope_id, count(*) AS observations, count(*) FILTER (v > 0) AS matched,
           avg(reward) AS logged_value, avg(v * reward) AS ips_value,
           stddev_samp(v * reward) / sqrt(count(*)) AS ips_error, sum(v * reward) / nullif(sum(v), 0) AS snips_value,
           sum(v) ^ 2 / nullif(sum(v * v), 0) AS effective_size, avg(q + v * (reward - q)) AS dr_value
    FROM weighed
    WHERE scope_id IS NOT NULL
    GROUP BY ALL
)
SELECT model_name, scope, scope_id, observations, matched,
       if(abs(COLUMNS('_(value|error|size)$')) < 1e-9, 0, COLUMNS('_(value|error|size)$'))
FROM estimates
