-- Daily onshore wind TWh per area with the sum over the 365 days ending that day, last year only.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unit_code, reading_ts
                                              ORDER BY received_at DESC) AS rn
                 FROM grid_readings WHERE production_type = 'Wind Onshore')
  WHERE rn = 1),
d AS (
  SELECT area, (reading_ts AT TIME ZONE 'Europe/Vienna')::DATE AS day,
         sum(coalesce(mw, 0)::DECIMAL(30,8)) * 0.00000025 AS e,
         count(*)::BIGINT AS readings
  FROM l GROUP BY 1, 2),
b AS (SELECT area, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
s AS (SELECT area, hi, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM b),
f AS (SELECT s.area, s.hi, s.day, coalesce(d.e, 0) AS e, coalesce(d.readings, 0) AS readings
      FROM s LEFT JOIN d USING (area, day))
SELECT a.area, 'windkraft' AS type, a.day AS date, round_even(a.e, 6)::DOUBLE AS value,
       round_even((SELECT sum(x.e) FROM f x WHERE x.area = a.area
                     AND x.day BETWEEN a.day - 364 AND a.day), 6)::DOUBLE AS trailing_year,
       'TWh' AS unit, a.readings::BIGINT AS readings
FROM f a WHERE a.day >= a.hi - 365
