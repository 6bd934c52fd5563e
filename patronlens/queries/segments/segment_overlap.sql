-- uses: current_membership
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, segment_name) AS size
    FROM current_membership
    WHERE in_segment = 1
)
SELECT account_id, a.segment_name AS segment_a, b.segment_name AS segment_b, count(*) AS both_count,
       max(a.size + b.size) - both_count AS either_count, both_count / either_count AS jaccard
FROM members a JOIN members b USING (account_id, customer_id)
WHERE a.segment_name < b.segment_name
GROUP BY account_id, a.segment_name, b.segment_name
