WITH {{decoded}},
timed AS (
  SELECT (epoch_us(arrival_ts) - CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+') THEN TRY_CAST(timestamp_ms AS BIGINT) * 1000 END) / 1e6 AS late
  FROM messages WHERE status = 'post'
)
SELECT CASE WHEN late IS NULL THEN 'unknown' WHEN late < 0 THEN 'early' WHEN late < 1 THEN '0-1s' WHEN late < 60 THEN '1s-1m'
            WHEN late < 600 THEN '1m-10m' WHEN late < 3600 THEN '10m-1h' ELSE '1h+' END AS bucket,
       count(*) AS posts, max(late) AS max_lateness_s
FROM timed GROUP BY 1
