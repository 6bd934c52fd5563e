-- uses: store_entries
SELECT * FROM store_entries WHERE is_profile AND unexpired
