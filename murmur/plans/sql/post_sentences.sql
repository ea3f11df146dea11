WITH {{decoded}}, {{sentences}}
SELECT msg_seq, arrival_ts, id, pos, sentence FROM sentences
