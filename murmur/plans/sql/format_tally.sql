WITH {{decoded}}, {{sentences}}, {{scores}}
SELECT msg_seq, coalesce(id, 'null') || ':' || chr(10) || 'Positive: ' || positive || chr(10) || 'Neutral: ' || neutral || chr(10)
       || 'Negative: ' || negative || chr(10) AS tally_text
FROM tallies
