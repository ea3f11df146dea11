WITH {{decoded}},
spread AS (
  SELECT date_trunc('minute', arrival_ts) - to_minutes(k) AS window_start
  FROM english, range(15) r(k)
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS post_count
FROM spread GROUP BY window_start
