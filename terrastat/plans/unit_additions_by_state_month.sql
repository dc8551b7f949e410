-- Newly commissioned units and net power per federal state, technology and month.
WITH so AS (
  SELECT bundesland AS federal_state, 'solar' AS technology,
         CASE WHEN regexp_full_match(inbetriebnahmedatum, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(inbetriebnahmedatum, '%Y-%m-%d')::DATE END AS d,
         CASE WHEN NOT isnan(nettonennleistung) THEN nettonennleistung END AS p
  FROM solar_units WHERE regexp_replace(einheit_mastr_nummer, '^\s+|\s+$', '', 'g') <> ''
), st0 AS (
  SELECT regexp_replace(einheit_mastr_nummer, '^\s+|\s+$', '', 'g') AS id, bundesland,
         coalesce(CASE WHEN regexp_full_match(inbetriebnahmedatum, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN try_strptime(inbetriebnahmedatum, '%Y-%m-%d')::DATE END,
                  CASE WHEN regexp_full_match(inbetriebnahmedatum, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                       THEN try_strptime(inbetriebnahmedatum, '%d.%m.%Y')::DATE END) AS d,
         CASE WHEN NOT isnan(nettonennleistung) THEN nettonennleistung END AS p
  FROM storage_units
), st AS (
  SELECT arg_min(bundesland, d) AS federal_state, 'storage' AS technology, min(d) AS d, max(p) AS p
  FROM st0 WHERE id <> '' GROUP BY id
), wi AS (
  SELECT bundesland AS federal_state, 'wind' AS technology,
         coalesce(CASE WHEN regexp_full_match(datum_inbetriebnahme, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN try_strptime(datum_inbetriebnahme, '%Y-%m-%d')::DATE END,
                  CASE WHEN regexp_full_match(datum_inbetriebnahme, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                       THEN try_strptime(datum_inbetriebnahme, '%d.%m.%Y')::DATE END) AS d,
         CASE WHEN regexp_full_match(replace(regexp_replace(nettonennleistung, '^\s+|\s+$', '', 'g'), ',', '.'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(regexp_replace(nettonennleistung, '^\s+|\s+$', '', 'g'), ',', '.')::DOUBLE END AS p
  FROM wind_turbines WHERE regexp_replace(einheit_mastr_nummer, '^\s+|\s+$', '', 'g') <> ''
)
SELECT federal_state, technology, date_trunc('month', d)::DATE AS month, count(*)::BIGINT AS units,
       round_even(sum(coalesce(p, 0)::DECIMAL(30,8)), 3)::DOUBLE AS net_power_kw
FROM (SELECT * FROM so UNION ALL SELECT * FROM st UNION ALL SELECT * FROM wi)
WHERE d IS NOT NULL GROUP BY 1, 2, 3
