WITH objects AS MATERIALIZED (
  SELECT feed, record_no, body::JSON AS body FROM raw_records WHERE feed IN ('gas_usage_at', 'gas_usage_de')),
cells AS (
  SELECT record_no, body, body->>'week' AS week, unnest(json_keys(body)) AS year FROM objects WHERE feed = 'gas_usage_de'),
figures AS (
  SELECT record_no, 'at' AS region, try_cast(body->>'date' AS DATE) AS period, 'AGGM' AS source, 'TWh' AS unit,
         try_cast(body->>'value' AS DECIMAL(18, 9)) AS value
  FROM objects WHERE feed = 'gas_usage_at' AND body->>'variable' = 'value'
  UNION ALL
  SELECT record_no, 'de', make_date(year::INT, 1, 1) + (7 * week::INT - 1), 'Bundesnetzagentur', 'GWh',
         try_cast(json_extract_string(body, '$."' || year || '"') AS DECIMAL(18, 9))
  FROM cells WHERE regexp_full_match(trim(week), '[0-9]+') AND year <> 'week'),
latest AS (
  SELECT region, period, source, unit, arg_max(value, record_no) AS value
  FROM figures WHERE value IS NOT NULL AND period IS NOT NULL GROUP BY ALL)
SELECT region, period, source, 'gas|usage' AS category, unit, round_even(value, 3)::DOUBLE AS value,
       max(period) OVER () AS "update", NULL::VARCHAR AS note
FROM latest
