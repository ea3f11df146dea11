WITH {{decoded}}
SELECT utc_offset, count(*) AS posts, count(*) / sum(count(*)) OVER () AS share FROM english GROUP BY utc_offset
