WITH {{decoded}}, {{sentences}}, {{scores}}
SELECT msg_seq, pos, tokens FROM eligible
