WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id
      ORDER BY scraped_at DESC, loaded_at DESC, source_file DESC, row_no DESC) AS rn
    FROM campaign_rows
  ) WHERE rn = 1
), counted AS (
  SELECT c.campaign_id, c.launched_at, count(e.campaign_id) AS earlier,
    count(e.campaign_id) FILTER (WHERE e.state = 'successful') AS earlier_successful, max(e.deadline) AS last
  FROM newest c LEFT JOIN newest e
    ON e.creator_id = c.creator_id AND e.campaign_id <> c.campaign_id
    AND e.state IN ('successful', 'failed') AND e.deadline < c.launched_at
  GROUP BY c.campaign_id, c.launched_at
)
SELECT campaign_id, earlier, earlier_successful,
  CASE WHEN earlier > 0 THEN earlier_successful / earlier END AS success_rate,
  (launched_at - last) // 86400 AS days_since_last
FROM counted
