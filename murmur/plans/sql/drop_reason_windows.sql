WITH {{decoded}}, {{sentences}},
spread AS (
  SELECT date_trunc('minute', arrival_ts) - to_minutes(k) AS window_start, *
  FROM checked, range(15) r(k)
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, coalesce(reason, 'kept') AS outcome, count(*) AS sentences
FROM spread GROUP BY window_start, coalesce(reason, 'kept')
