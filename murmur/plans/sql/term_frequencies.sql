WITH {{decoded}}, {{sentences}}, {{scores}},
tok AS (SELECT msg_seq, pos, unnest(tokens) AS token FROM eligible)
SELECT token, count(*) AS occurrences, count(DISTINCT (msg_seq, pos)) AS sentences,
       token IN (SELECT term FROM lexicon_terms) AS in_lexicon
FROM tok GROUP BY token
