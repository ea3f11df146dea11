WITH {{decoded}},
counted AS (
  SELECT min(arrival_ts) AS arrival_ts FROM english WHERE id IS NOT NULL GROUP BY id
  UNION ALL SELECT arrival_ts FROM english WHERE id IS NULL
),
spread AS (
  SELECT date_trunc('minute', arrival_ts) - to_minutes(k) AS window_start, *
  FROM counted, range(15) r(k)
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS post_count FROM spread GROUP BY window_start
