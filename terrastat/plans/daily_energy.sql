-- Daily TWh per area and production type on Vienna days, zero-filled between first and last day.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unit_code, reading_ts
                                              ORDER BY received_at DESC) AS rn FROM grid_readings)
  WHERE rn = 1),
d AS (
  SELECT area, production_type, (reading_ts AT TIME ZONE 'Europe/Vienna')::DATE AS day,
         sum(coalesce(mw, 0)::DECIMAL(30,8)) * 0.00000025 AS e,
         count(DISTINCT CASE WHEN mw IS NOT NULL THEN reading_ts END)::BIGINT AS readings
  FROM l GROUP BY 1, 2, 3),
b AS (SELECT area, production_type, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1, 2),
s AS (SELECT area, production_type, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM b)
SELECT s.area, s.production_type, s.day, round_even(coalesce(d.e, 0), 6)::DOUBLE AS energy_twh,
       coalesce(d.readings, 0)::BIGINT AS readings
FROM s LEFT JOIN d USING (area, production_type, day)
