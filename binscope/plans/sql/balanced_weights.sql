-- include: _kept_features
SELECT label, count(*) AS rows, (SELECT count(*) FROM kept) / (2.0 * count(*)) AS weight
FROM kept GROUP BY label
