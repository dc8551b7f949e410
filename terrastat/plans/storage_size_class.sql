-- Size class of every storage unit row.
WITH p AS (
  SELECT mastr_nummer,
         arg_max_null(CASE WHEN regexp_full_match(replace(regexp_replace(nutzbare_speicherkapazitaet, '^\s+|\s+$', '', 'g'), ',', '.'),
                                             '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                      THEN replace(regexp_replace(nutzbare_speicherkapazitaet, '^\s+|\s+$', '', 'g'), ',', '.')::DOUBLE END,
                 record_no) AS cap
  FROM storage_plants WHERE mastr_nummer IS NOT NULL GROUP BY 1
)
SELECT u.einheit_mastr_nummer AS unit_id, p.cap AS capacity_kwh,
       CASE WHEN u.technologie = 'Batterie' THEN
              CASE WHEN p.cap <= 30 THEN 'Heimspeicher' WHEN p.cap <= 1000 THEN 'Gewerbespeicher'
                   WHEN p.cap > 1000 THEN 'Grossspeicher' END
            ELSE u.technologie END AS category
FROM storage_units u LEFT JOIN p ON p.mastr_nummer = u.spe_mastr_nummer
