WITH {{decoded}}, {{sentences}}, {{scores}}
SELECT msg_seq, arrival_ts, id, positive_folded AS positive, neutral, negative_folded AS negative FROM tallies
