WITH {{decoded}},
firsts AS (SELECT id, min(arrival_ts) AS first_post_arrival FROM messages WHERE status = 'post' AND id IS NOT NULL GROUP BY id)
SELECT n.msg_seq, n.deleted_id, f.first_post_arrival IS NOT NULL AS found, f.first_post_arrival
FROM messages n LEFT JOIN firsts f ON f.id = n.deleted_id
WHERE n.status = 'delete' AND n.deleted_id IS NOT NULL
