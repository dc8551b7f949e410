-- Monthly TWh per area and production type with the sum of this and the 11 preceding rows.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unit_code, reading_ts
                                              ORDER BY received_at DESC) AS rn FROM grid_readings)
  WHERE rn = 1),
m AS (
  SELECT area, production_type,
         date_trunc('month', (reading_ts AT TIME ZONE 'Europe/Vienna')::DATE)::DATE AS month,
         sum(coalesce(mw, 0)::DECIMAL(30,8)) * 0.00000025 AS e
  FROM l GROUP BY 1, 2, 3)
SELECT area, production_type, month, round_even(e, 6)::DOUBLE AS value,
       CASE WHEN count(*) OVER w = 12 THEN round_even(sum(e) OVER w, 6)::DOUBLE END AS trailing_12
FROM m WINDOW w AS (PARTITION BY area, production_type ORDER BY month
                    ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
