-- uses: current_counters
SELECT * EXCLUDE (versions) FROM current_counters
