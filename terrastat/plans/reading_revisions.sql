-- Quarter hours whose delivered values differ (null distinct from every number).
WITH d AS (SELECT DISTINCT unit_code, reading_ts, received_at, mw FROM grid_readings)
SELECT unit_code, reading_ts,
       arg_min_null(mw, received_at) AS first_mw, arg_max_null(mw, received_at) AS last_mw,
       count(DISTINCT received_at)::BIGINT AS deliveries,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM d GROUP BY unit_code, reading_ts
HAVING count(DISTINCT coalesce(mw::VARCHAR, 'null')) >= 2
