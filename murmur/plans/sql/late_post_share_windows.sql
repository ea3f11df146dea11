WITH {{decoded}},
flagged AS (
  SELECT arrival_ts,
         CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+')
                   AND epoch_us(arrival_ts) - TRY_CAST(timestamp_ms AS BIGINT) * 1000 >= 60000000 THEN 1 ELSE 0 END AS late
  FROM english
),
spread AS (SELECT date_trunc('minute', arrival_ts) - to_minutes(k) AS window_start, late FROM flagged, range(15) r(k))
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS posts, sum(late)::BIGINT AS late_posts,
       sum(late) / count(*) AS late_share
FROM spread GROUP BY window_start
