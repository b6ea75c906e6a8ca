WITH newest AS (
  SELECT * FROM campaign_rows
  QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY scraped_at DESC, loaded_at DESC, source_file DESC, row_no DESC) = 1
), kept AS (
  SELECT campaign_id, CASE state WHEN 'successful' THEN 1 ELSE 0 END AS label, md5('123:' || campaign_id) AS h
  FROM newest
  WHERE state IN ('successful', 'failed') AND goal IS NOT NULL AND staff_pick IS NOT NULL
    AND launched_at IS NOT NULL AND deadline IS NOT NULL AND created_at IS NOT NULL
), sided AS (
  SELECT *, row_number() OVER (ORDER BY h) <= (3 * count(*) OVER () + 9) // 10 AS in_test FROM kept
)
SELECT campaign_id, label, in_test,
  CASE WHEN NOT in_test THEN (row_number() OVER (PARTITION BY label, in_test ORDER BY h) - 1) % 5 END AS fold
FROM sided
