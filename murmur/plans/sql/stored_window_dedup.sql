WITH stored AS (
  SELECT doc_id, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, post_count,
         positive, neutral, negative, timezone('UTC', written_at) AS written_at
  FROM stored_windows WHERE window_start IS NOT NULL AND window_end IS NOT NULL
)
SELECT window_start, window_end, arg_max(doc_id, (written_at, doc_id)) AS keep_doc_id, count(*) AS copies
FROM stored GROUP BY window_start, window_end
