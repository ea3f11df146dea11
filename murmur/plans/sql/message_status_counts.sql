WITH {{decoded}}
SELECT status, count(*) AS messages FROM messages GROUP BY status
