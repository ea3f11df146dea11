WITH {{decoded}}, {{sentences}}, {{scores}},
minutes AS (
  SELECT date_trunc('minute', arrival_ts) AS minute, sum(positive + neutral + negative)::BIGINT AS counted, sum(negative)::BIGINT AS negative
  FROM tallies GROUP BY ALL
),
windows AS (
  SELECT minute - to_minutes(k) AS window_start, sum(counted)::BIGINT AS counted, sum(negative)::BIGINT AS negative
  FROM minutes, range(15) r(k) GROUP BY ALL
),
based AS (
  SELECT w.window_start, w.counted, w.negative, coalesce(sum(m.counted), 0)::BIGINT AS base_counted, coalesce(sum(m.negative), 0)::BIGINT AS base_negative
  FROM windows w LEFT JOIN minutes m ON m.minute >= w.window_start - INTERVAL 3 DAY AND m.minute < w.window_start
  GROUP BY ALL
),
tested AS (
  SELECT *, CASE WHEN counted > 0 AND base_negative > 0 AND base_negative < base_counted
                 THEN (negative - counted * (base_negative / base_counted))
                      / sqrt(counted * (base_negative / base_counted) * (1 - base_negative / base_counted)) END AS z
  FROM based
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, counted, negative, base_counted, base_negative, z, coalesce(z >= 3, false) AS alert
FROM tested
