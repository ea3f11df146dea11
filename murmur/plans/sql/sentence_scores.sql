WITH {{decoded}}, {{sentences}}, {{scores}}
SELECT msg_seq, pos, score, label FROM labeled
