WITH {{decoded}}
SELECT msg_seq, arrival_ts, status, id, text, user_lang, utc_offset FROM messages
