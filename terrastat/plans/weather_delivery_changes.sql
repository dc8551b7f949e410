-- Change set of delivery 1 against the days of delivery 0 (lowest line per station and day in each).
WITH p AS (
  SELECT station_id AS station,
         CASE WHEN regexp_full_match(mess_datum, '[0-9]{8}') THEN try_strptime(mess_datum, '%Y%m%d')::DATE END AS date,
         coalesce(try_cast(regexp_extract(file_name, '_([0-9]+)\.txt$', 1) AS INTEGER), 0) AS delivery, line_no,
         CASE WHEN (tnk::VARCHAR ILIKE '%nan%') OR tnk = -999 THEN NULL ELSE tnk END AS a,
         CASE WHEN (txk::VARCHAR ILIKE '%nan%') OR txk = -999 THEN NULL ELSE txk END AS b,
         CASE WHEN (tmk::VARCHAR ILIKE '%nan%') OR tmk = -999 THEN NULL ELSE tmk END AS c,
         CASE WHEN (shk_tag::VARCHAR ILIKE '%nan%') OR shk_tag = -999 THEN NULL ELSE shk_tag END AS d
  FROM weather_days
), r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY delivery, station, date ORDER BY line_no) AS rn
                 FROM p WHERE date IS NOT NULL) WHERE rn = 1
), o AS (SELECT * FROM r WHERE delivery = 0), n AS (SELECT * FROM r WHERE delivery = 1)
SELECT n.station, n.date,
       CASE WHEN o.station IS NULL THEN 'insert'
            WHEN (n.a IS DISTINCT FROM o.a) OR (n.b IS DISTINCT FROM o.b) OR (n.c IS DISTINCT FROM o.c)
                 OR (n.d IS DISTINCT FROM o.d) THEN 'update' ELSE 'unchanged' END AS action,
       CASE WHEN o.station IS NULL THEN 0
            ELSE (n.a IS DISTINCT FROM o.a)::INT + (n.b IS DISTINCT FROM o.b)::INT
                 + (n.c IS DISTINCT FROM o.c)::INT + (n.d IS DISTINCT FROM o.d)::INT END::INTEGER AS changed_fields
FROM n LEFT JOIN o ON o.station = n.station AND o.date = n.date
