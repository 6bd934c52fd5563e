-- uses: current_counters
SELECT * EXCLUDE (versions), strftime(computed_at, '%Y%m') AS month_key, versions
FROM current_counters
