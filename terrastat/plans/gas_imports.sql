WITH objects AS MATERIALIZED (
  SELECT feed, record_no, body::JSON AS body FROM raw_records WHERE feed IN ('countries', 'gas_imports')),
countries AS (
  SELECT body->>'name_de' AS name, min(body->>'id') AS id FROM objects
  WHERE feed = 'countries' AND body->>'name_de' IS NOT NULL GROUP BY 1),
members AS (SELECT record_no, body, unnest(json_keys(body)) AS origin FROM objects WHERE feed = 'gas_imports'),
figures AS (
  SELECT record_no, origin, try_strptime(body->>'date', '%d.%m.%Y')::DATE AS date,
         try_cast(replace(json_extract_string(body, '$."' || origin || '"'), ',', '.') AS DOUBLE) AS value
  FROM members WHERE origin <> 'date')
SELECT 'DE' AS "Country", c.id AS import_country, CASE WHEN c.id IS NULL THEN origin END AS import_source,
       date, arg_max(value, record_no) AS value
FROM figures LEFT JOIN countries c ON c.name = origin
WHERE value IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
