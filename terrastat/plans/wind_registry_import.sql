-- Turbine table rebuilt from the export: valid rows reprojected from UTM 32N, decoded and parsed.
WITH c AS (
  SELECT 6378137.0 AS a, (1 / 298.257222101) / (2 - 1 / 298.257222101) AS n
), k AS (
  SELECT a / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS rect,
         n / 2 - 2 * n ^ 2 / 3 + 37 * n ^ 3 / 96 - n ^ 4 / 360 AS b1,
         n ^ 2 / 48 + n ^ 3 / 15 - 437 * n ^ 4 / 1440 AS b2,
         17 * n ^ 3 / 480 - 37 * n ^ 4 / 840 AS b3,
         4397 * n ^ 4 / 161280 AS b4,
         2 * n - 2 * n ^ 2 / 3 - 2 * n ^ 3 + 116 * n ^ 4 / 45 AS d1,
         7 * n ^ 2 / 3 - 8 * n ^ 3 / 5 - 227 * n ^ 4 / 45 AS d2,
         56 * n ^ 3 / 15 - 136 * n ^ 4 / 35 AS d3,
         4279 * n ^ 4 / 630 AS d4
  FROM c
), t AS (
  SELECT w.*, regexp_replace(einheit_mastr_nummer, '^\s+|\s+$', '', 'g') AS tid,
         CASE WHEN regexp_full_match(replace(regexp_replace(x_25832, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(regexp_replace(x_25832, '^\s+|\s+$', '', 'g'), ',', '.')::DOUBLE END AS x,
         CASE WHEN regexp_full_match(replace(regexp_replace(y_25832, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(regexp_replace(y_25832, '^\s+|\s+$', '', 'g'), ',', '.')::DOUBLE END AS y,
         CASE WHEN regexp_full_match(replace(regexp_replace(nettonennleistung, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(regexp_replace(nettonennleistung, '^\s+|\s+$', '', 'g'), ',', '.')::DOUBLE END AS p
  FROM wind_turbines w
), xi AS (
  SELECT t.*, k.*, y / (0.9996 * rect) AS xi0, (x - 500000) / (0.9996 * rect) AS eta0
  FROM t, k
), pr AS (
  SELECT xi.*,
         xi0 - (b1 * sin(2 * xi0) * cosh(2 * eta0) + b2 * sin(4 * xi0) * cosh(4 * eta0)
                + b3 * sin(6 * xi0) * cosh(6 * eta0) + b4 * sin(8 * xi0) * cosh(8 * eta0)) AS xp,
         eta0 - (b1 * cos(2 * xi0) * sinh(2 * eta0) + b2 * cos(4 * xi0) * sinh(4 * eta0)
                 + b3 * cos(6 * xi0) * sinh(6 * eta0) + b4 * cos(8 * xi0) * sinh(8 * eta0)) AS ep
  FROM xi
), ch AS (
  SELECT pr.*, asin(sin(xp) / cosh(ep)) AS chi, atan2(sinh(ep), cos(xp)) AS lam FROM pr
), ll AS (
  SELECT ch.*,
         CASE WHEN x IS NOT NULL AND y IS NOT NULL AND y <= 10000000 THEN
           (chi + d1 * sin(2 * chi) + d2 * sin(4 * chi) + d3 * sin(6 * chi) + d4 * sin(8 * chi)) * 180 / pi() END AS lat,
         CASE WHEN x IS NOT NULL AND y IS NOT NULL AND y <= 10000000 THEN 9 + lam * 180 / pi() END AS lon
  FROM ch
), v AS (
  SELECT ll.*,
         CASE WHEN NOT coalesce(regexp_full_match(tid, 'SEE9[\p{L}\p{N}]*'), false) THEN 'Invalid ID'
              WHEN x IS NULL OR y IS NULL THEN 'Missing projected coordinates'
              WHEN y > 10000000 THEN 'Coordinate transform failed'
              WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) OR abs(lat) > 90 OR abs(lon) > 180
                THEN 'Invalid transformed lat/lon'
              WHEN p IS NULL OR p <= 0 THEN 'Invalid or missing net power' END AS reason
  FROM ll
)
SELECT tid AS id, name_windpark AS name, 'DE' AS country,
       CASE einheit_betriebsstatus WHEN 'In Betrieb' THEN 35 WHEN 'In Realisierung' THEN 31
            WHEN 'Stillgelegt' THEN 50 WHEN 'Genehmigt' THEN 23 WHEN 'Geplant' THEN 20 ELSE 0 END::BIGINT AS status,
       lat, lon, p AS power_kw, p AS net_power_kw,
       coalesce(CASE WHEN regexp_full_match(datum_inbetriebnahme, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(datum_inbetriebnahme, '%Y-%m-%d')::DATE END,
                CASE WHEN regexp_full_match(datum_inbetriebnahme, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(datum_inbetriebnahme, '%d.%m.%Y')::DATE END) AS commissioning_date,
       coalesce(CASE WHEN regexp_full_match(datum_genehmigung, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(datum_genehmigung, '%Y-%m-%d')::DATE END,
                CASE WHEN regexp_full_match(datum_genehmigung, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(datum_genehmigung, '%d.%m.%Y')::DATE END,
                CASE WHEN regexp_full_match(datum_antrag, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(datum_antrag, '%Y-%m-%d')::DATE END,
                CASE WHEN regexp_full_match(datum_antrag, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(datum_antrag, '%d.%m.%Y')::DATE END) AS last_update,
       coalesce(CASE WHEN regexp_full_match(datum_endgueltige_stilllegung, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(datum_endgueltige_stilllegung, '%Y-%m-%d')::DATE END,
                CASE WHEN regexp_full_match(datum_endgueltige_stilllegung, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(datum_endgueltige_stilllegung, '%d.%m.%Y')::DATE END) AS shutdown_date,
       CASE WHEN regexp_full_match(replace(regexp_replace(nabenhoehe, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN replace(regexp_replace(nabenhoehe, '^\s+|\s+$', '', 'g'), ',', '.')::DOUBLE END AS height,
       CASE WHEN regexp_full_match(replace(regexp_replace(rotordurchmesser, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN replace(regexp_replace(rotordurchmesser, '^\s+|\s+$', '', 'g'), ',', '.')::DOUBLE END AS rotor_diameter,
       bundesland AS federal_state, landkreis AS district, gemeinde AS municipality,
       CASE WHEN length(regexp_replace(ags_gemeinde, '^\s+|\s+$', '', 'g')) < 8
            THEN lpad(regexp_replace(ags_gemeinde, '^\s+|\s+$', '', 'g'), 8, '0')
            ELSE regexp_replace(ags_gemeinde, '^\s+|\s+$', '', 'g') END AS region
FROM v WHERE reason IS NULL
