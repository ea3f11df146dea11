WITH stored AS (
  SELECT doc_id, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, post_count,
         positive, neutral, negative, timezone('UTC', written_at) AS written_at
  FROM stored_windows WHERE window_start IS NOT NULL AND window_end IS NOT NULL
),
span AS (SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS window_start FROM stored)
SELECT window_start FROM span EXCEPT SELECT window_start FROM stored
