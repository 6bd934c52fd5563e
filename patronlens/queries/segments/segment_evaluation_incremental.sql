-- uses: segment_evaluation_full, changed_profiles, current_membership
WITH fresh AS (
    SELECT e.* FROM segment_evaluation_full e JOIN changed_profiles USING (account_id, customer_id)
    WHERE needs_segments
)
SELECT *, true AS refreshed FROM fresh
UNION ALL
SELECT *, false FROM current_membership ANTI JOIN fresh USING (account_id, customer_id, segment_name)
