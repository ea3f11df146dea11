WITH {{decoded}}, {{sentences}}, {{scores}},
tok AS (SELECT date_trunc('hour', arrival_ts) AS hour_start, unnest(tokens) AS term FROM eligible),
counts AS (SELECT hour_start, term, count(*) AS n FROM tok GROUP BY hour_start, term),
hours AS (SELECT hour_start, sum(n)::BIGINT AS total FROM counts GROUP BY hour_start),
spans AS (
  SELECT h.hour_start, any_value(h.total) AS total, sum(b.total)::BIGINT AS before_total
  FROM hours h JOIN hours b ON b.hour_start >= h.hour_start - INTERVAL 24 HOUR AND b.hour_start < h.hour_start
  GROUP BY h.hour_start
),
words AS (
  SELECT c.hour_start, c.term, any_value(c.n) AS n, coalesce(sum(b.n), 0)::BIGINT AS before_count
  FROM counts c LEFT JOIN counts b
    ON b.term = c.term AND b.hour_start >= c.hour_start - INTERVAL 24 HOUR AND b.hour_start < c.hour_start
  GROUP BY c.hour_start, c.term
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY n * before_total - total * before_count DESC, term) AS rank
  FROM words JOIN spans USING (hour_start) WHERE n * before_total > total * before_count
)
SELECT hour_start, rank::INTEGER AS rank, term, n AS occurrences, before_count, total * before_count / before_total AS expected
FROM ranked WHERE rank <= 10
