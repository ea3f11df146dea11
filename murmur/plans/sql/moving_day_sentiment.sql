WITH {{decoded}}, {{sentences}}, {{scores}},
panes AS (
  SELECT date_trunc('minute', arrival_ts) AS pane, count(*) AS posts, sum(positive) AS positive, sum(neutral) AS neutral, sum(negative) AS negative
  FROM tallies GROUP BY ALL
),
spread AS (SELECT pane - to_minutes(k) AS window_start, posts, positive, neutral, negative FROM panes, range(1440) r(k))
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, CAST(sum(posts) AS BIGINT) AS post_count,
       CAST(sum(positive) AS BIGINT) AS positive, CAST(sum(neutral) AS BIGINT) AS neutral, CAST(sum(negative) AS BIGINT) AS negative
FROM spread GROUP BY window_start
