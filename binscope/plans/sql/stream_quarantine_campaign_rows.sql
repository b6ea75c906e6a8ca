SELECT campaign_id, source_file, row_no, reasons FROM (
  SELECT campaign_id, source_file, row_no,
    list_sort(list_filter([
      CASE WHEN NOT json_valid(category) OR category IS NULL THEN 'category'
           WHEN coalesce(json_type(category, '$.slug'), '') <> 'VARCHAR' THEN 'category' END,
      CASE WHEN goal IS NULL THEN 'goal' END,
      CASE WHEN staff_pick IS NULL THEN 'staff_pick' END,
      CASE WHEN state IS NULL OR state NOT IN ('live', 'successful', 'failed', 'canceled', 'suspended') THEN 'state' END,
      CASE WHEN launched_at IS NULL OR deadline IS NULL OR created_at IS NULL THEN 'times' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM campaign_rows
) WHERE len(reasons) > 0
