WITH lines AS (
  SELECT station_id AS station, try_strptime(mess_datum, '%Y%m%d')::DATE AS date, file_name LIKE '%\_1.txt' ESCAPE '\' AS later,
         line_no, CASE WHEN NOT isnan(tmk) AND tmk <> -999 THEN tmk END AS mean
  FROM weather_days WHERE try_strptime(mess_datum, '%Y%m%d') IS NOT NULL),
days AS (
  SELECT station, date, mean, year(date)::INT AS year FROM (
    SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY station, date ORDER BY later DESC, line_no) = 1)
  WHERE mean IS NOT NULL),
runs AS (
  SELECT a.station, a.year, a.date, min(b.mean) > 5 AS warm, max(b.mean) < 5 AS cold
  FROM days a JOIN days b ON b.station = a.station AND b.year = a.year AND b.date BETWEEN a.date AND a.date + 5
  GROUP BY ALL HAVING count(*) = 6),
years AS (
  SELECT station, year FROM days GROUP BY ALL
  HAVING make_date(year + 1, 1, 1) - make_date(year, 1, 1) - count(*) <= 15),
starts AS (SELECT station, year, min(date) AS season_start FROM runs SEMI JOIN years USING (station, year) WHERE warm GROUP BY ALL),
ends AS (
  SELECT s.station, s.year, min(r.date) AS season_end FROM starts s JOIN runs r USING (station, year)
  WHERE r.cold AND r.date >= make_date(s.year, 7, 1) AND r.date > s.season_start GROUP BY ALL)
SELECT station, year, season_start, coalesce(season_end, make_date(year + 1, 1, 1)) AS season_end,
       (coalesce(season_end, make_date(year + 1, 1, 1)) - season_start)::BIGINT AS days
FROM starts LEFT JOIN ends USING (station, year)
