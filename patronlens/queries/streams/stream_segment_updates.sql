-- uses: segment_evaluation_full, changed_profiles
SELECT account_id, customer_id, segment_name, last_computed_at
FROM segment_evaluation_full JOIN changed_profiles USING (account_id, customer_id)
WHERE in_segment = 1
