WITH {{decoded}},
timed AS (
  SELECT arrival_ts, make_timestamp(TRY_CAST(timestamp_ms AS BIGINT) * 1000) AS created FROM english
  WHERE regexp_full_match(timestamp_ms, '[0-9]+')
),
spread AS (SELECT date_trunc('minute', created) - to_minutes(k) AS window_start, arrival_ts FROM timed, range(15) r(k)),
added AS (
  SELECT window_start, greatest(window_start + INTERVAL 15 MINUTE, date_trunc('minute', arrival_ts) + INTERVAL 1 MINUTE) AS as_of, count(*) AS posts
  FROM spread GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, (row_number() OVER earlier - 1)::INT AS revision, as_of,
       (sum(posts) OVER earlier)::BIGINT AS post_count
FROM added WHERE as_of <= window_start + INTERVAL 75 MINUTE
WINDOW earlier AS (PARTITION BY window_start ORDER BY as_of)
