-- Cumulative solar units and net power per German region and month end,
-- 2023-01-31 through 2024-12-31, written as a brute-force range sum.
WITH u AS (
  SELECT regexp_replace(gemeindeschluessel, '^\s+|\s+$', '', 'g') AS k,
         CASE WHEN regexp_full_match(inbetriebnahmedatum, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(inbetriebnahmedatum, '%Y-%m-%d')::DATE END AS s,
         CASE WHEN regexp_full_match(datum_endgueltige_stilllegung, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(datum_endgueltige_stilllegung, '%Y-%m-%d')::DATE END AS e,
         coalesce(CASE WHEN NOT isnan(nettonennleistung) THEN nettonennleistung END, 0.0) AS p
  FROM solar_units
), ev AS (
  SELECT k, date_trunc('month', s)::DATE AS m, 1 AS du, p::DECIMAL(30,8) AS dp
  FROM u WHERE regexp_full_match(k, '[0-9]{8}') AND s IS NOT NULL
  UNION ALL
  SELECT k, date_trunc('month', e)::DATE, -1, -(p::DECIMAL(30,8))
  FROM u WHERE regexp_full_match(k, '[0-9]{8}') AND s IS NOT NULL AND e IS NOT NULL
), rk AS (
  SELECT id AS region,
         CASE layer WHEN 'state' THEN 2 WHEN 'district' THEN 5 ELSE 8 END AS lv,
         CASE layer WHEN 'state' THEN substr(code, 1, 2) WHEN 'district' THEN substr(code, 1, 5)
              ELSE code_short END AS key
  FROM regions WHERE country = 'DE'
), rk2 AS (
  SELECT * FROM rk WHERE key IS NOT NULL AND regexp_replace(key, '^\s+|\s+$', '', 'g') <> ''
), months AS (
  SELECT last_day(m::DATE) AS d FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)
), matched AS (
  SELECT r.region, ev.m, ev.du, ev.dp FROM ev JOIN rk2 r ON r.key = substr(ev.k, 1, r.lv)
), spine AS (
  SELECT r.region, months.d FROM (SELECT DISTINCT region FROM rk2) r, months
), cum AS (
  SELECT s.region, s.d, coalesce(sum(m.du), 0)::BIGINT AS units_count,
         round_even(coalesce(sum(m.dp), 0), 4)::DOUBLE AS net_power_kw
  FROM spine s LEFT JOIN matched m ON m.region = s.region AND m.m <= s.d
  GROUP BY s.region, s.d
), pot AS (
  SELECT region, max(CASE WHEN NOT isnan(potential) THEN potential END) AS potential,
         max(roofs_count) AS roofs_count
  FROM solar_potential GROUP BY region
)
SELECT c.region, c.d AS date, c.units_count, c.net_power_kw,
       CASE WHEN coalesce(p.potential, 0) > 0
            THEN round_even(100.0 * c.net_power_kw / p.potential, 4) ELSE 0.0 END AS net_potential_share,
       CASE WHEN coalesce(p.roofs_count, 0) > 0
            THEN round_even(100.0 * c.units_count / p.roofs_count, 4) ELSE 0.0 END AS roofs_solar_share
FROM cum c LEFT JOIN pot p ON p.region = c.region
