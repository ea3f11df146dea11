WITH {{decoded}}
SELECT msg_seq, arrival_ts, status, value FROM messages WHERE status IN ('malformed', 'no_language')
