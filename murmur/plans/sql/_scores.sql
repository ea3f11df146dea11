eligible AS (
  SELECT msg_seq, arrival_ts, pos, sentence, regexp_extract_all(lower(sentence), '[a-z]+') AS tokens
  FROM checked WHERE reason IS NULL
),
token_rows AS (
  SELECT msg_seq, pos, unnest(tokens) AS term FROM eligible
),
hits AS (
  SELECT msg_seq, pos, sum(weight) AS w FROM token_rows JOIN lexicon_terms USING (term) GROUP BY msg_seq, pos
),
scores AS (
  SELECT e.msg_seq, e.arrival_ts, e.pos, CAST(coalesce(h.w, 0) AS INTEGER) AS score
  FROM eligible e LEFT JOIN hits h USING (msg_seq, pos)
),
labeled AS (
  SELECT *, CASE WHEN score <= -5 THEN 'Very negative' WHEN score <= -1 THEN 'Negative' WHEN score = 0 THEN 'Neutral'
                 WHEN score <= 4 THEN 'Positive' ELSE 'Very positive' END AS label
  FROM scores
),
tallies AS (
  SELECT p.msg_seq, p.arrival_ts, p.id, p.utc_offset, p.user_id,
         CAST(count(*) FILTER (WHERE l.label = 'Positive') AS BIGINT) AS positive,
         CAST(count(*) FILTER (WHERE l.label = 'Neutral') AS BIGINT) AS neutral,
         CAST(count(*) FILTER (WHERE l.label = 'Negative') AS BIGINT) AS negative,
         CAST(count(*) FILTER (WHERE l.label IN ('Positive', 'Very positive')) AS BIGINT) AS positive_folded,
         CAST(count(*) FILTER (WHERE l.label IN ('Negative', 'Very negative')) AS BIGINT) AS negative_folded
  FROM english p LEFT JOIN labeled l USING (msg_seq)
  GROUP BY p.msg_seq, p.arrival_ts, p.id, p.utc_offset, p.user_id
)
