-- include: _kept_features
, found AS (SELECT root, count(*) AS kept_rows FROM kept WHERE root IS NOT NULL GROUP BY root),
tax AS (SELECT DISTINCT slug AS root FROM category_tree WHERE parent_id IS NULL)
SELECT coalesce(f.root, t.root) AS root, t.root IS NOT NULL AS in_taxonomy,
  coalesce(f.kept_rows, 0) AS kept_rows, l.lvl::INTEGER AS level, coalesce(l.lvl = 1, false) AS dropped,
  CASE WHEN l.lvl > 1 THEN 'category_' || l.level END AS dummy
FROM found f FULL OUTER JOIN tax t ON f.root = t.root LEFT JOIN levels l ON l.level = f.root
