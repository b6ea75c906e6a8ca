SELECT source_file, row_no, campaign_id,
  CASE WHEN backers_count = 0 THEN NULL ELSE round_even(usd_pledged / backers_count, 2) END AS pledge_per_backer
FROM campaign_rows
