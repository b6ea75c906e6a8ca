SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id
    ORDER BY scraped_at DESC, loaded_at DESC, source_file DESC, row_no DESC) AS rn
  FROM campaign_rows
) WHERE rn = 1
