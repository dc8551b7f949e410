-- Stop coordinates per normalised name: the valid row with the greatest stop_row.
WITH r AS (
  SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS stop_key, stop_row,
         CASE WHEN regexp_full_match(regexp_replace(wgs84_lat, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN regexp_replace(wgs84_lat, '^\s+|\s+$', '', 'g')::DOUBLE END AS lat,
         CASE WHEN regexp_full_match(regexp_replace(wgs84_lon, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN regexp_replace(wgs84_lon, '^\s+|\s+$', '', 'g')::DOUBLE END AS lon
  FROM transit_stops
)
SELECT stop_key, arg_max(lat, stop_row) AS lat, arg_max(lon, stop_row) AS lon
FROM r WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1
