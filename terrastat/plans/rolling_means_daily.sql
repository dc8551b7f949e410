-- Means over the last 7, 30 and 365 daily rows per area, only for complete windows.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unit_code, reading_ts
                                              ORDER BY received_at DESC) AS rn FROM grid_readings)
  WHERE rn = 1),
d AS (
  SELECT area, (reading_ts AT TIME ZONE 'Europe/Vienna')::DATE AS day,
         sum(coalesce(mw, 0)::DECIMAL(30,8)) * 0.00000025 AS e
  FROM l GROUP BY 1, 2),
b AS (SELECT area, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
s AS (SELECT area, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM b),
f AS (SELECT s.area, s.day, coalesce(d.e, 0)::DOUBLE AS e,
             row_number() OVER (PARTITION BY s.area ORDER BY s.day) AS rn
      FROM s LEFT JOIN d USING (area, day)),
g AS (SELECT * FROM (VALUES ('week', 7), ('month', 30), ('year', 365)) t(grain, n))
SELECT a.area, g.grain, a.day AS date,
       (SELECT avg(x.e) FROM f x WHERE x.area = a.area AND x.rn BETWEEN a.rn - g.n + 1 AND a.rn) AS value
FROM f a, g WHERE a.rn >= g.n
