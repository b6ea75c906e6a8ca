-- include: _kept_features
SELECT source_file, row_no, copy, label,
  ('0x' || substr(md5('123:' || source_file || ':' || row_no::VARCHAR || ':' || copy::VARCHAR), 1, 8))::BIGINT % 10000 < 3000 AS in_30
FROM kept
