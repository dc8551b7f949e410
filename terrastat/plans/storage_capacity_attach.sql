-- Plant capacity (last row per plant number, point or decimal comma) attached to every unit row.
WITH p AS (
  SELECT mastr_nummer,
         arg_max_null(CASE WHEN regexp_full_match(replace(regexp_replace(nutzbare_speicherkapazitaet, '^\s+|\s+$', '', 'g'), ',', '.'),
                                             '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                      THEN replace(regexp_replace(nutzbare_speicherkapazitaet, '^\s+|\s+$', '', 'g'), ',', '.')::DOUBLE END,
                 record_no) AS cap
  FROM storage_plants WHERE mastr_nummer IS NOT NULL GROUP BY 1
)
SELECT u.einheit_mastr_nummer AS unit_id, u.spe_mastr_nummer AS plant_id,
       u.inbetriebnahmedatum AS commissioning,
       CASE WHEN (SELECT count(*) FROM storage_plants) = 0 THEN u.nutzbare_speicherkapazitaet
            ELSE p.cap END AS capacity_kwh
FROM storage_units u LEFT JOIN p ON p.mastr_nummer = u.spe_mastr_nummer
