WITH {{decoded}}, {{sentences}}, {{scores}}, spread AS (
  SELECT date_trunc('minute', arrival_ts) - to_minutes(k) AS window_start, *
  FROM tallies, range(15) r(k)
), computed AS (SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS post_count, sum(positive)::BIGINT AS positive,
       sum(neutral)::BIGINT AS neutral, sum(negative)::BIGINT AS negative
FROM spread GROUP BY window_start), stored AS (
  SELECT doc_id, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, post_count,
         positive, neutral, negative, timezone('UTC', written_at) AS written_at
  FROM stored_windows WHERE window_start IS NOT NULL AND window_end IS NOT NULL
), kept AS (
  SELECT window_start, arg_max(window_end, (written_at, doc_id)) AS window_end, arg_max_null(post_count, (written_at, doc_id)) AS post_count,
         arg_max(positive, (written_at, doc_id)) AS positive, arg_max(neutral, (written_at, doc_id)) AS neutral,
         arg_max(negative, (written_at, doc_id)) AS negative
  FROM stored GROUP BY window_start
)
SELECT s.window_start, s.post_count AS stored_post_count, c.post_count AS computed_post_count,
       s.positive AS stored_positive, c.positive AS computed_positive, s.neutral AS stored_neutral, c.neutral AS computed_neutral,
       s.negative AS stored_negative, c.negative AS computed_negative,
       (s.positive <> c.positive OR s.neutral <> c.neutral OR s.negative <> c.negative
        OR coalesce(s.post_count <> c.post_count, false)) AS differs
FROM kept s JOIN computed c USING (window_start)
