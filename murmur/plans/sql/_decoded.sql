raw AS (
  SELECT msg_seq, timezone('UTC', arrival_ts) AS arrival_ts, value,
         CASE WHEN json_valid(value) THEN json_type(value) END AS top_type
  FROM feed_messages
),
typed AS (
  SELECT *,
         CASE WHEN top_type = 'OBJECT' THEN json_type(value, '$.user') END AS user_type,
         CASE WHEN top_type = 'OBJECT' THEN list_contains(json_keys(value), 'delete') ELSE false END AS has_delete
  FROM raw
),
decoded AS (
  SELECT msg_seq, arrival_ts, value,
         CASE WHEN has_delete THEN 'delete'
              WHEN top_type IS DISTINCT FROM 'OBJECT' OR (user_type IS NOT NULL AND user_type NOT IN ('OBJECT', 'NULL')) THEN 'malformed'
              WHEN user_type IS NULL OR user_type = 'NULL' OR json_extract_string(value, '$.user.lang') IS NULL THEN 'no_language'
              ELSE 'post' END AS status
  FROM typed
),
messages AS (
  SELECT msg_seq, arrival_ts, value, status,
         CASE WHEN status <> 'malformed' THEN json_extract_string(value, '$.id') END AS id,
         CASE WHEN status <> 'malformed' THEN json_extract_string(value, '$.text') END AS text,
         CASE WHEN status <> 'malformed' AND json_type(value, '$.user') = 'OBJECT' THEN json_extract_string(value, '$.user.id') END AS user_id,
         CASE WHEN status <> 'malformed' AND json_type(value, '$.user') = 'OBJECT' THEN json_extract_string(value, '$.user.lang') END AS user_lang,
         CASE WHEN status <> 'malformed' AND json_type(value, '$.user') = 'OBJECT'
                   AND regexp_full_match(json_extract_string(value, '$.user.utc_offset'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(value, '$.user.utc_offset') AS INTEGER) END AS utc_offset,
         CASE WHEN status <> 'malformed' THEN json_extract_string(value, '$.timestamp_ms') END AS timestamp_ms,
         CASE WHEN status = 'delete' THEN json_extract_string(value, '$.delete.status.id') END AS deleted_id
  FROM decoded
),
english AS (
  SELECT * FROM messages WHERE status = 'post' AND user_lang = 'en'
)
