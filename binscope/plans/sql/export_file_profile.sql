WITH d AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM campaign_rows) GROUP BY source_file)
SELECT c.source_file, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows,
  count(DISTINCT campaign_id) AS campaigns,
  count(*) FILTER (WHERE state = 'successful') AS successful,
  count(*) FILTER (WHERE state = 'failed') AS failed,
  count(*) FILTER (WHERE state = 'live') AS live,
  count(*) FILTER (WHERE state IS NULL OR state NOT IN ('successful', 'failed', 'live')) AS other_state,
  min(scraped_at) AS scraped_at, min(loaded_at) AS first_loaded_at,
  floor(date_diff('second', min(scraped_at), min(loaded_at)) / 86400)::BIGINT AS load_delay_days
FROM campaign_rows c JOIN d USING (source_file) GROUP BY c.source_file
