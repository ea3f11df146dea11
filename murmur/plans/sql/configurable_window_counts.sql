WITH {{decoded}},
spread AS (
  SELECT make_timestamp((epoch_us(arrival_ts) // 300000000) * 300000000) - to_minutes(5 * k) AS window_start
  FROM english, range(12) r(k)
)
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, count(*) AS post_count FROM spread GROUP BY window_start
