-- uses: linear_scores
SELECT account_id, customer_id, arm AS arm_chosen, linear_score, score
FROM (SELECT * FROM linear_scores QUALIFY score >= max(score) OVER (PARTITION BY account_id, customer_id) - 1e-9)
QUALIFY row_number() OVER (PARTITION BY account_id, customer_id ORDER BY arm_order) = 1
