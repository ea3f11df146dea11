WITH {{decoded}}, {{sentences}}, {{scores}},
named AS (
  SELECT msg_seq, unnest(json_extract_string(value, '$.entities.user_mentions[*].screen_name')) AS name FROM english
),
mentions AS (
  SELECT DISTINCT msg_seq, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS screen_name
  FROM named WHERE name <> ''
)
SELECT CAST(arrival_ts AS DATE) AS day, screen_name, count(*) AS posts,
       sum(positive)::BIGINT AS positive, sum(neutral)::BIGINT AS neutral, sum(negative)::BIGINT AS negative
FROM tallies JOIN mentions USING (msg_seq) GROUP BY ALL
