-- Extent of each unit's deduplicated series and its latest value.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unit_code, reading_ts
                                              ORDER BY received_at DESC) AS rn FROM grid_readings)
  WHERE rn = 1)
SELECT unit_code, min(area) AS area, min(production_type) AS production_type,
       count(*)::BIGINT AS readings, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
       arg_max_null(mw, reading_ts) AS latest_mw
FROM l GROUP BY unit_code
