WITH {{decoded}}, {{sentences}}
SELECT msg_seq, pos, sentence, reason IS NULL AS eligible, reason FROM checked
