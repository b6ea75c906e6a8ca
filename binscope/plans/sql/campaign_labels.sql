SELECT source_file, row_no, campaign_id,
  CASE WHEN state = 'successful' THEN 1 ELSE 0 END AS label,
  CASE WHEN staff_pick THEN 1 WHEN NOT staff_pick THEN 0 END AS staff_pick_flag
FROM campaign_rows WHERE state IN ('successful', 'failed')
