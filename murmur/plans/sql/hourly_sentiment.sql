WITH {{decoded}}, {{sentences}}, {{scores}}
SELECT date_trunc('hour', arrival_ts) AS hour_start, count(*) AS post_count, sum(positive)::BIGINT AS positive,
       sum(neutral)::BIGINT AS neutral, sum(negative)::BIGINT AS negative
FROM tallies GROUP BY 1
