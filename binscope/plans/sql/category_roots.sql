SELECT category,
  CASE WHEN json_valid(category) THEN CASE WHEN json_type(category, '$.slug') = 'VARCHAR'
       THEN json_extract_string(category, '$.slug') END END AS slug,
  CASE WHEN json_valid(category) THEN CASE WHEN json_type(category, '$.slug') = 'VARCHAR'
       THEN split_part(json_extract_string(category, '$.slug'), '/', 1) END END AS root,
  count(*) AS rows
FROM campaign_rows GROUP BY category
