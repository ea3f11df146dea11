WITH RECURSIVE {{decoded}}, {{sentences}}, {{scores}}, firsts AS (
  SELECT DISTINCT ON (id) id, msg_seq, user_id, json_extract_string(value, '$.in_reply_to_status_id') AS parent
  FROM messages WHERE status = 'post' AND id IS NOT NULL ORDER BY id, arrival_ts, msg_seq
), tree AS (
  SELECT id AS root_id, id, 0 AS steps FROM firsts WHERE parent IS NULL OR parent NOT IN (SELECT id FROM firsts)
  UNION ALL
  SELECT t.root_id, f.id, t.steps + 1 FROM tree t JOIN firsts f ON f.parent = t.id
)
SELECT root_id, count(*) AS posts, count(DISTINCT user_id) AS accounts, max(steps) AS depth, coalesce(sum(positive), 0)::BIGINT AS positive,
       coalesce(sum(neutral), 0)::BIGINT AS neutral, coalesce(sum(negative), 0)::BIGINT AS negative
FROM tree JOIN firsts USING (id) LEFT JOIN (SELECT msg_seq, positive, neutral, negative FROM tallies) USING (msg_seq)
GROUP BY root_id HAVING count(*) > 1
