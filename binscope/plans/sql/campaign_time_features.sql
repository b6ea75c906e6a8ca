SELECT source_file, row_no,
  month(DATE '1970-01-01' + CAST(floor(launched_at / 86400) AS INTEGER))::INTEGER AS launched_month,
  floor((deadline - launched_at) / 86400)::BIGINT AS launch_duration,
  floor((deadline - created_at) / 86400)::BIGINT AS created_duration
FROM campaign_rows
