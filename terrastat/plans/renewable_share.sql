-- Renewable share per area: quarter hours (UTC), Vienna days, and trailing 7/30/365-day means.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unit_code, reading_ts
                                              ORDER BY received_at DESC) AS rn FROM grid_readings)
  WHERE rn = 1),
q AS (
  SELECT area AS country, reading_ts,
         sum(CASE WHEN production_type IN ('Biomass', 'Geothermal', 'Hydro Run-of-river and poundage',
                                           'Hydro Water Reservoir', 'Marine', 'Other renewable', 'Solar',
                                           'Wind Offshore', 'Wind Onshore')
                  THEN coalesce(mw, 0)::DECIMAL(30,8) ELSE 0 END) AS ren,
         sum(coalesce(mw, 0)::DECIMAL(30,8)) AS tot
  FROM l GROUP BY 1, 2),
d AS (
  SELECT country, (reading_ts AT TIME ZONE 'Europe/Vienna')::DATE AS day,
         CASE WHEN sum(tot) > 0 THEN round_even(100 * sum(ren) / sum(tot), 6)::DOUBLE END AS value
  FROM q GROUP BY 1, 2),
w AS (
  SELECT country, day, value,
         count(value) OVER (PARTITION BY country ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
         avg(value) OVER (PARTITION BY country ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m7,
         count(value) OVER (PARTITION BY country ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
         avg(value) OVER (PARTITION BY country ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS m30,
         count(value) OVER (PARTITION BY country ORDER BY day ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) AS n365,
         avg(value) OVER (PARTITION BY country ORDER BY day ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) AS m365
  FROM d),
r AS (
  SELECT strftime(reading_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS period, country, '15min' AS category,
         CASE WHEN tot > 0 THEN round_even(100 * ren / tot, 6)::DOUBLE END AS value FROM q
  UNION ALL SELECT strftime(day, '%Y-%m-%d'), country, 'day', value FROM d
  UNION ALL SELECT strftime(day, '%Y-%m-%d'), country, 'week', round_even(m7, 6) FROM w WHERE n7 = 7
  UNION ALL SELECT strftime(day, '%Y-%m-%d'), country, 'month', round_even(m30, 6) FROM w WHERE n30 = 30
  UNION ALL SELECT strftime(day, '%Y-%m-%d'), country, 'year', round_even(m365, 6) FROM w WHERE n365 = 365)
SELECT period, country, category, value, substr(period, 1, 4) AS year FROM r WHERE value IS NOT NULL
