-- Net change of solar unit count and net power per municipality key and month.
WITH u AS (
  SELECT regexp_replace(gemeindeschluessel, '^\s+|\s+$', '', 'g') AS k,
         CASE WHEN regexp_full_match(inbetriebnahmedatum, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(inbetriebnahmedatum, '%Y-%m-%d')::DATE END AS s,
         CASE WHEN regexp_full_match(datum_endgueltige_stilllegung, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(datum_endgueltige_stilllegung, '%Y-%m-%d')::DATE END AS e,
         coalesce(CASE WHEN NOT isnan(nettonennleistung) THEN nettonennleistung END, 0.0) AS p
  FROM solar_units
), ev AS (
  SELECT k, s AS d, 1 AS du, p::DECIMAL(30,8) AS dp
  FROM u WHERE regexp_full_match(k, '[0-9]{8}') AND s IS NOT NULL
  UNION ALL
  SELECT k, e, -1, -(p::DECIMAL(30,8))
  FROM u WHERE regexp_full_match(k, '[0-9]{8}') AND s IS NOT NULL AND e IS NOT NULL
)
SELECT k AS ags_code, year(d)::INTEGER AS year, month(d)::INTEGER AS month,
       sum(du)::BIGINT AS delta_units, round_even(sum(dp), 4)::DOUBLE AS delta_power_kw
FROM ev GROUP BY 1, 2, 3
