-- Unit numbers (trimmed, non-empty) occurring in two or more rows of one registry delivery.
WITH s AS (
  SELECT 'solar' AS registry, regexp_replace(einheit_mastr_nummer, '^\s+|\s+$', '', 'g') AS unit_id,
         count(*) AS rows, count(DISTINCT s) AS distinct_versions
  FROM solar_units s GROUP BY 1, 2
), st AS (
  SELECT 'storage', regexp_replace(einheit_mastr_nummer, '^\s+|\s+$', '', 'g'),
         count(*), count(DISTINCT s)
  FROM storage_units s GROUP BY 1, 2
), w AS (
  SELECT 'wind', regexp_replace(einheit_mastr_nummer, '^\s+|\s+$', '', 'g'),
         count(*), count(DISTINCT s)
  FROM wind_turbines s GROUP BY 1, 2
)
SELECT registry, unit_id, rows::BIGINT AS rows, distinct_versions::BIGINT AS distinct_versions
FROM (SELECT * FROM s UNION ALL SELECT * FROM st UNION ALL SELECT * FROM w)
WHERE unit_id IS NOT NULL AND unit_id <> '' AND rows >= 2
