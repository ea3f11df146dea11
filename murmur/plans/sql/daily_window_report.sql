WITH {{decoded}}, {{sentences}}, {{scores}},
spread AS (
  SELECT date_trunc('minute', arrival_ts) - to_minutes(k) AS window_start, *
  FROM tallies, range(15) r(k)
)
SELECT CAST(window_start AS DATE) AS day, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS post_count,
       sum(positive)::BIGINT AS positive, sum(neutral)::BIGINT AS neutral, sum(negative)::BIGINT AS negative
FROM spread GROUP BY window_start
