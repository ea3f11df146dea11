WITH {{decoded}},
timed AS (
  SELECT make_timestamp(TRY_CAST(timestamp_ms AS BIGINT) * 1000) AS created FROM english
  WHERE regexp_full_match(timestamp_ms, '[0-9]+')
),
spread AS (SELECT date_trunc('minute', created) - to_minutes(k) AS window_start FROM timed, range(15) r(k))
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS post_count FROM spread GROUP BY window_start
