WITH m AS (SELECT DISTINCT date_trunc('minute', timezone('UTC', arrival_ts)) AS minute_start FROM feed_messages),
span AS (SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start FROM m)
SELECT minute_start FROM span EXCEPT SELECT minute_start FROM m
