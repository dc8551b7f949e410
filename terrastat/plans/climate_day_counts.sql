WITH lines AS (
  SELECT station_id, try_strptime(mess_datum, '%Y%m%d')::DATE AS date, file_name LIKE '%\_1.txt' ESCAPE '\' AS later, line_no,
         nullif(nullif(tnk, -999), 'nan'::DOUBLE) AS low, nullif(nullif(txk, -999), 'nan'::DOUBLE) AS high,
         nullif(nullif(shk_tag, -999), 'nan'::DOUBLE) AS snow
  FROM weather_days WHERE try_strptime(mess_datum, '%Y%m%d') IS NOT NULL),
days AS (
  SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY later DESC, line_no) = 1)
SELECT station_id AS station, year(date)::INT AS year, count(*) AS days, count_if(low < 0)::BIGINT AS frost_days,
       count_if(high < 0)::BIGINT AS ice_days, count_if(high >= 25)::BIGINT AS summer_days, count_if(high >= 30)::BIGINT AS hot_days,
       count_if(low >= 20)::BIGINT AS tropical_nights, count_if(snow >= 1)::BIGINT AS snow_days
FROM days GROUP BY ALL
