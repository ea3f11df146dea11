WITH {{decoded}}, {{sentences}}, {{scores}},
used AS (SELECT DISTINCT unnest(tokens) AS term FROM eligible)
SELECT term, weight, 'unmatchable' AS reason FROM lexicon_terms WHERE regexp_matches(term, '[^a-z]')
UNION ALL
SELECT term, weight, 'unused' AS reason FROM lexicon_terms
WHERE NOT regexp_matches(term, '[^a-z]') AND term NOT IN (SELECT term FROM used)
