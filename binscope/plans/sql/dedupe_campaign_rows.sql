SELECT DISTINCT * FROM campaign_rows
