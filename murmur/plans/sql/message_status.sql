WITH {{decoded}}
SELECT msg_seq, status FROM messages
