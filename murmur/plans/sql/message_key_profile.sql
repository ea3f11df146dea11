WITH {{decoded}},
keyed AS (SELECT DISTINCT msg_seq, unnest(json_keys(value)) AS key_name FROM raw WHERE top_type = 'OBJECT')
SELECT key_name, count(*) AS messages FROM keyed GROUP BY key_name
