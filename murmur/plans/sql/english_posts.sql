WITH {{decoded}}
SELECT msg_seq, arrival_ts, id, text, utc_offset FROM english
