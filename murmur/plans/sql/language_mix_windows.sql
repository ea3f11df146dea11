WITH {{decoded}},
spread AS (
  SELECT date_trunc('minute', arrival_ts) - to_minutes(k) AS window_start, *
  FROM (SELECT * FROM messages WHERE status = 'post'), range(15) r(k)
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, user_lang, count(*) AS posts
FROM spread GROUP BY window_start, user_lang
