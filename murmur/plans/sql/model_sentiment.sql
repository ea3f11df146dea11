WITH {{decoded}}, {{sentences}}, {{scores}}
SELECT msg_seq, pos, label FROM labeled
