SELECT * REPLACE (coalesce(arm, 'unknown') AS arm) FROM campaign_actions
