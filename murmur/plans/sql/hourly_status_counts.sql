WITH {{decoded}}
SELECT date_trunc('hour', arrival_ts) AS hour_start, status, count(*) AS messages FROM messages GROUP BY 1, 2
