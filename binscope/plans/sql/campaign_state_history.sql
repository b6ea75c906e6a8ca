WITH seen AS (
  SELECT campaign_id, scraped_at, state FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id, scraped_at
      ORDER BY loaded_at DESC, source_file DESC, row_no DESC) AS rn
    FROM campaign_rows
  ) WHERE rn = 1
), marked AS (
  SELECT *, row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w AS changed
  FROM seen WINDOW w AS (PARTITION BY campaign_id ORDER BY scraped_at)
), numbered AS (
  SELECT *, CAST(sum(changed::INT) OVER (PARTITION BY campaign_id ORDER BY scraped_at) AS INT) AS period FROM marked
), periods AS (
  SELECT campaign_id, period, any_value(state) AS state, min(scraped_at) AS valid_from, count(*) AS snapshots
  FROM numbered GROUP BY campaign_id, period
)
SELECT campaign_id, period, state, valid_from,
  lead(valid_from) OVER (PARTITION BY campaign_id ORDER BY period) AS valid_to, snapshots
FROM periods
