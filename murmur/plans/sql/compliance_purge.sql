WITH {{decoded}}, scrubs AS (
  SELECT json_extract_string(value, '$.scrub_geo.user_id') AS user_id,
         max(TRY_CAST(json_extract_string(value, '$.scrub_geo.up_to_status_id') AS HUGEINT)) AS up_to
  FROM messages WHERE status <> 'malformed' GROUP BY ALL
)
SELECT msg_seq, arrival_ts, id, text, coalesce(TRY_CAST(id AS HUGEINT) <= up_to, false) AS geo_removed
FROM messages LEFT JOIN scrubs USING (user_id)
WHERE status = 'post' AND (id IS NULL OR id NOT IN (SELECT deleted_id FROM messages WHERE deleted_id IS NOT NULL))
