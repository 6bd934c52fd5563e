SELECT row_number() OVER (
           ORDER BY decided_at DESC, account_id, customer_id, arm_chosen, feature_snapshot
       )::INT AS row_no,
       *
FROM decision_log
QUALIFY row_no <= 100
