WITH {{decoded}}, {{sentences}}, {{scores}},
tok AS (SELECT msg_seq, pos, unnest(tokens) AS term FROM eligible),
matched AS (SELECT msg_seq, pos, count(*) AS n_matched FROM tok WHERE term IN (SELECT term FROM lexicon_terms) GROUP BY msg_seq, pos),
per AS (
  SELECT CAST(e.arrival_ts AS DATE) AS day, len(e.tokens) AS n_tokens, coalesce(m.n_matched, 0) AS n_matched
  FROM eligible e LEFT JOIN matched m USING (msg_seq, pos)
)
SELECT day, count(*) AS sentences, sum(n_tokens)::BIGINT AS tokens, sum(n_matched)::BIGINT AS matched,
       CASE WHEN sum(n_tokens) <> 0 THEN sum(n_matched) / sum(n_tokens) END AS matched_share,
       count(*) FILTER (WHERE n_matched > 0) AS scored_sentences
FROM per GROUP BY day
