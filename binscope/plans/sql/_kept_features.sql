-- Kept rows, their raw features and the standardized long feature table.
WITH kept AS (
  SELECT *,
    row_number() OVER (PARTITION BY source_file, row_no ORDER BY source_file) AS copy,
    CASE WHEN state = 'successful' THEN 1 ELSE 0 END AS label,
    CASE WHEN json_valid(category) THEN CASE WHEN json_type(category, '$.slug') = 'VARCHAR'
         THEN split_part(json_extract_string(category, '$.slug'), '/', 1) END END AS root
  FROM campaign_rows
  WHERE state IN ('successful', 'failed') AND goal IS NOT NULL AND staff_pick IS NOT NULL
    AND launched_at IS NOT NULL AND deadline IS NOT NULL AND created_at IS NOT NULL
),
levels AS (
  SELECT level, row_number() OVER (ORDER BY level) AS lvl
  FROM (SELECT DISTINCT root AS level FROM kept WHERE root IS NOT NULL)
),
raw AS (
  SELECT k.source_file, k.row_no, k.copy, k.label, f.feature, f.x
  FROM kept k, LATERAL (VALUES
    ('goal', k.goal::DOUBLE),
    ('launched_month', month(DATE '1970-01-01' + CAST(floor(k.launched_at / 86400) AS INTEGER))::DOUBLE),
    ('launch_duration', floor((k.deadline - k.launched_at) / 86400)::DOUBLE),
    ('created_duration', floor((k.deadline - k.created_at) / 86400)::DOUBLE),
    ('name_word_len', coalesce(len(regexp_extract_all(k.name, '[^\s\x0b\x1c-\x1f\x{85}\p{Z}]+')), 0)::DOUBLE),
    ('blurb_word_len', coalesce(len(regexp_extract_all(k.blurb, '[^\s\x0b\x1c-\x1f\x{85}\p{Z}]+')), 0)::DOUBLE),
    ('staff_pick_0', CASE WHEN NOT k.staff_pick THEN 1.0 ELSE 0.0 END),
    ('staff_pick_1', CASE WHEN k.staff_pick THEN 1.0 ELSE 0.0 END)
  ) f(feature, x)
  UNION ALL
  SELECT k.source_file, k.row_no, k.copy, k.label, 'category_' || l.level,
    CASE WHEN k.root = l.level THEN 1.0 ELSE 0.0 END
  FROM kept k CROSS JOIN levels l WHERE l.lvl > 1
),
moments AS (
  SELECT feature, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS std FROM raw GROUP BY feature
),
features AS (
  SELECT r.source_file, r.row_no, r.copy, r.label, r.feature,
    CASE WHEN m.std = 0 THEN 0.0 ELSE (r.x - m.mean) / m.std END AS value
  FROM raw r JOIN moments m USING (feature)
),
counts AS (
  SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) AS n FROM kept
),
fold_sizes AS (
  SELECT c.label, g.fold,
    CASE WHEN c.label = 0
      THEN (CASE WHEN n0 > g.fold THEN (n0 - 1 - g.fold) // 15 + 1 ELSE 0 END)
      ELSE (CASE WHEN n > g.fold THEN (n - 1 - g.fold) // 15 + 1 ELSE 0 END)
         - (CASE WHEN n0 > g.fold THEN (n0 - 1 - g.fold) // 15 + 1 ELSE 0 END)
    END AS size
  FROM counts, (VALUES (0), (1)) c(label), range(15) g(fold)
),
fold_bounds AS (
  SELECT label, fold, hi - size AS lo, hi
  FROM (SELECT *, sum(size) OVER (PARTITION BY label ORDER BY fold) AS hi FROM fold_sizes)
),
ranked AS (
  SELECT source_file, row_no, copy, label,
    row_number() OVER (PARTITION BY label ORDER BY source_file, row_no, copy) - 1 AS r
  FROM kept
),
folds AS (
  SELECT r.source_file, r.row_no, r.copy, r.label, b.fold::INTEGER AS fold
  FROM ranked r JOIN fold_bounds b ON r.label = b.label AND r.r >= b.lo AND r.r < b.hi
),
centered_fx AS (
  SELECT f.feature, f.value AS x, f.label, fo.fold
  FROM features f JOIN folds fo USING (source_file, row_no, copy)
),
centered_params AS (
  SELECT feature, model AS fold, sum(x) / count(*) AS m,
    sum(x * label) - (sum(x) / count(*)) * sum(label) AS s
  FROM (SELECT c.feature, g.model, c.x, c.label FROM centered_fx c, range(15) g(model) WHERE c.fold <> g.model)
  GROUP BY feature, model
),
centered_counts AS (
  SELECT c.feature, c.fold,
    count(*) FILTER (WHERE c.label = 1 AND p.s * (c.x - p.m) > 0) AS tp,
    count(*) FILTER (WHERE c.label = 0 AND p.s * (c.x - p.m) > 0) AS fp,
    count(*) FILTER (WHERE c.label = 0 AND NOT (p.s * (c.x - p.m) > 0)) AS tn,
    count(*) FILTER (WHERE c.label = 1 AND NOT (p.s * (c.x - p.m) > 0)) AS fn
  FROM centered_fx c JOIN centered_params p USING (feature, fold)
  GROUP BY c.feature, c.fold
),
centered_fold_scores AS (
  SELECT feature, fold, v.metric, tp, fp, tn, fn, v.value
  FROM centered_counts, LATERAL (VALUES
    ('BIC', 2 * ((fp + fn) * -ln(pow(2, -52)) + (tp + tn) * -ln(1 - pow(2, -52))) / (tp + fp + tn + fn)
            + 2 * ln(tp + fp + tn + fn)),
    ('sensitivity', CASE WHEN tp + fn = 0 THEN NULL ELSE tp::DOUBLE / (tp + fn) END),
    ('specificity', CASE WHEN tn + fp = 0 THEN NULL ELSE tn::DOUBLE / (tn + fp) END),
    ('PPV', CASE WHEN tp + fp = 0 THEN NULL ELSE tp::DOUBLE / (tp + fp) END),
    ('NPV', CASE WHEN tn + fn = 0 THEN NULL ELSE tn::DOUBLE / (tn + fn) END),
    ('balanced_accuracy',
      (coalesce(CASE WHEN tp + fn = 0 THEN NULL ELSE tp::DOUBLE / (tp + fn) END, 0)
       + coalesce(CASE WHEN tn + fp = 0 THEN NULL ELSE tn::DOUBLE / (tn + fp) END, 0))
      / ((CASE WHEN tp + fn = 0 THEN 0 ELSE 1 END) + (CASE WHEN tn + fp = 0 THEN 0 ELSE 1 END))),
    ('f1', CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END)
  ) v(metric, value)
),
centered_table AS (
  SELECT feature, metric,
    CASE WHEN count(value) = count(*) THEN avg(value) END AS mean,
    CASE WHEN count(value) = count(*) THEN 2 * stddev_pop(value) END AS spread
  FROM centered_fold_scores GROUP BY feature, metric
),
centered_leaderboard AS (
  SELECT metric,
    row_number() OVER (PARTITION BY metric ORDER BY mean IS NULL,
      CASE WHEN metric = 'BIC' THEN round(mean, 9) ELSE -round(mean, 9) END, feature)::INTEGER AS rank,
    feature, mean, spread,
    CASE WHEN mean IS NULL OR spread IS NULL THEN NULL
         WHEN metric = 'BIC' THEN spread
         ELSE least(spread, 1 - mean, mean) END AS bar
  FROM centered_table
)
