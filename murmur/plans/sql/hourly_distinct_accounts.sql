WITH {{decoded}}
SELECT date_trunc('hour', arrival_ts) AS hour_start, count(DISTINCT user_id) AS accounts, count(*) AS posts FROM english GROUP BY 1
