WITH {{decoded}}, {{sentences}}
SELECT coalesce(reason, 'kept') AS outcome, count(*) AS sentences FROM checked GROUP BY 1
