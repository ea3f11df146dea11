WITH {{decoded}}, {{sentences}}, {{scores}}, spread AS (
  SELECT date_trunc('minute', arrival_ts) - to_minutes(k) AS window_start, positive, neutral, negative
  FROM tallies, range(15) r(k)
),
rs AS (
  SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end,
         CAST(sum(positive) AS BIGINT) AS positive, CAST(sum(neutral) AS BIGINT) AS neutral,
         CAST(sum(negative) AS BIGINT) AS negative
  FROM spread GROUP BY window_start
)
SELECT window_start, '{"positive":' || positive || ',"neutral":' || neutral || ',"negative":' || negative || '}' AS document FROM rs
