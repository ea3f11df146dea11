SELECT arg_min(msg_seq, (arrival_ts, msg_seq)) AS msg_seq, timezone('UTC', min(arrival_ts)) AS arrival_ts, value
FROM feed_messages GROUP BY value
