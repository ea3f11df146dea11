WITH {{decoded}}, {{sentences}}, {{scores}}
SELECT msg_seq, arrival_ts, id, positive, neutral, negative FROM tallies
