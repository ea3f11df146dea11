WITH {{decoded}},
withdrawn AS (SELECT DISTINCT deleted_id AS id FROM messages WHERE status = 'delete' AND deleted_id IS NOT NULL),
kept AS (SELECT * FROM english e WHERE e.id IS NULL OR NOT EXISTS (SELECT 1 FROM withdrawn w WHERE w.id = e.id)),
spread AS (
  SELECT date_trunc('minute', arrival_ts) - to_minutes(k) AS window_start, *
  FROM kept, range(15) r(k)
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS post_count FROM spread GROUP BY window_start
