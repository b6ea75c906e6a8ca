-- include: _kept_features
SELECT root, month(DATE '1970-01-01' + CAST(floor(launched_at / 86400) AS INTEGER))::INTEGER AS launched_month,
  count(*) AS rows, sum(label)::BIGINT AS successful, sum(label) / count(*) AS success_rate
FROM kept GROUP BY 1, 2
