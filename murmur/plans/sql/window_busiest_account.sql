WITH {{decoded}},
spread AS (
  SELECT date_trunc('minute', arrival_ts) - to_minutes(k) AS window_start, *
  FROM english, range(15) r(k)
),
per AS (SELECT window_start, user_id, count(*) AS posts FROM spread GROUP BY window_start, user_id),
ranked AS (
  SELECT *, sum(posts) OVER (PARTITION BY window_start) AS total,
         row_number() OVER (PARTITION BY window_start ORDER BY posts DESC, user_id IS NULL, TRY_CAST(user_id AS HUGEINT), user_id) AS rn
  FROM per
)
SELECT window_start, user_id AS top_user_id, posts AS top_posts, posts / total AS share FROM ranked WHERE rn = 1
