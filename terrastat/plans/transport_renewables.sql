WITH objects AS MATERIALIZED (SELECT record_no, body::JSON AS body FROM raw_records WHERE feed = 'statistics')
SELECT body->>'geo' AS region, body->>'TIME_PERIOD' AS period, 'share_renewable' AS category, 'Percentage' AS unit,
       'Eurostat' AS source, NULL::VARCHAR AS note, arg_max(try_cast(body->>'OBS_VALUE' AS DOUBLE), record_no) AS value
FROM objects
WHERE body->>'nrg_bal' = 'REN_TRA' AND try_cast(body->>'OBS_VALUE' AS DOUBLE) IS NOT NULL AND body->>'geo' IS NOT NULL
GROUP BY ALL
