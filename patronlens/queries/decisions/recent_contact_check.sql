SELECT account_id, customer_id, decided_at >= TIMESTAMP '2025-06-23 18:00:00' AS contacted,
       if(contacted, decided_at, NULL) AS last_contact_at, if(contacted, arm_chosen, NULL) AS arm_used
FROM decision_log
QUALIFY row_number() OVER (PARTITION BY account_id, customer_id ORDER BY decided_at DESC, arm_chosen) = 1
