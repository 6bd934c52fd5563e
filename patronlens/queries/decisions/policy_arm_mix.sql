-- uses: policy_sends
SELECT account_id, policy, arm, count(*) AS customers, fsum(probability) AS conversions,
       count(*) FILTER (unnecessary_discount) AS unnecessary_discounts,
       count(*) / sum(count(*)) OVER (PARTITION BY account_id, policy) AS share
FROM policy_sends
GROUP BY account_id, policy, arm
