WITH {{decoded}},
withdrawn AS (SELECT DISTINCT deleted_id AS id FROM messages WHERE status = 'delete' AND deleted_id IS NOT NULL)
SELECT p.id, arg_min(p.user_id, (p.arrival_ts, p.msg_seq)) AS user_id, arg_min(p.user_lang, (p.arrival_ts, p.msg_seq)) AS user_lang,
       min(p.arrival_ts) AS first_arrival, max(p.arrival_ts) AS last_arrival, count(*) AS deliveries,
       bool_or(w.id IS NOT NULL) AS deleted
FROM messages p LEFT JOIN withdrawn w ON w.id = p.id
WHERE p.status = 'post' AND p.id IS NOT NULL GROUP BY p.id
