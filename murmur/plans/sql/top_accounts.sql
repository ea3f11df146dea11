WITH {{decoded}},
per AS (SELECT CAST(arrival_ts AS DATE) AS day, user_id, count(*) AS posts FROM english GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, user_id IS NULL, TRY_CAST(user_id AS HUGEINT), user_id) AS rank
  FROM per
)
SELECT day, CAST(rank AS INTEGER) AS rank, user_id, posts FROM ranked WHERE rank <= 10
