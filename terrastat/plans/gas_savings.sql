WITH figures AS (
  SELECT record_no, try_cast(body::JSON->>'date' AS DATE) AS date, try_cast(body::JSON->>'value' AS DECIMAL(18, 9))::DOUBLE AS twh
  FROM raw_records WHERE feed = 'gas_usage_at' AND body::JSON->>'variable' = 'value'),
gas AS (
  SELECT date, arg_max(twh, record_no) AS twh FROM figures WHERE date IS NOT NULL AND twh IS NOT NULL GROUP BY date),
lines AS (
  SELECT try_strptime(mess_datum, '%Y%m%d')::DATE AS date, nullif(nullif(tmk, -999), 'nan'::DOUBLE)::DECIMAL(18, 4) AS mean
  FROM weather_days WHERE station_id IN (SELECT station_id FROM stations WHERE country = 'AT')
  QUALIFY row_number() OVER (PARTITION BY station_id, mess_datum ORDER BY file_name LIKE '%\_1.txt' ESCAPE '\' DESC, line_no) = 1),
temperatures AS (
  SELECT date, sum(mean)::DOUBLE / count(mean) AS mean FROM lines WHERE mean IS NOT NULL AND date IS NOT NULL GROUP BY date),
days AS (
  SELECT date, twh, CASE WHEN mean <= 12 THEN 20 - mean ELSE 0 END AS degrees FROM gas JOIN temperatures USING (date)),
line AS (
  SELECT regr_slope(twh, degrees) AS slope, regr_intercept(twh, degrees) AS start, min(degrees) < max(degrees) AS varied
  FROM days WHERE year(date) = 2023)
SELECT date_trunc('month', date)::DATE AS month, count(*) AS days, sum(twh) AS used_twh,
       sum(CASE WHEN varied THEN start + slope * degrees END) AS expected_twh,
       sum(CASE WHEN varied THEN start + slope * degrees END) - sum(twh) AS saved_twh
FROM days, line GROUP BY ALL
