SELECT DISTINCT account_id, customer_id, arm_chosen, decided_at FROM decision_log
