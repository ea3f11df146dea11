WITH {{decoded}}, {{sentences}}, {{scores}}
SELECT user_id, count(*) AS posts, sum(positive)::BIGINT AS positive, sum(neutral)::BIGINT AS neutral, sum(negative)::BIGINT AS negative
FROM tallies GROUP BY user_id
