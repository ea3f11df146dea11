WITH rows AS (
  SELECT label, regexp_extract_all(lower(text), '[a-z]+') AS tokens, sentence_id
  FROM labeled_sentences WHERE label IN ('Very negative', 'Negative', 'Neutral', 'Positive', 'Very positive')
),
tok AS (SELECT sentence_id, unnest(tokens) AS term FROM rows),
hit AS (SELECT sentence_id, sum(weight) AS w FROM tok JOIN lexicon_terms USING (term) GROUP BY sentence_id),
scored AS (SELECT r.label, coalesce(h.w, 0) AS score FROM rows r LEFT JOIN hit h USING (sentence_id))
SELECT label, CASE WHEN score <= -5 THEN 'Very negative' WHEN score <= -1 THEN 'Negative' WHEN score = 0 THEN 'Neutral'
                   WHEN score <= 4 THEN 'Positive' ELSE 'Very positive' END AS predicted, count(*) AS sentences
FROM scored GROUP BY 1, 2
