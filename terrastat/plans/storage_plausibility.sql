-- Storage unit rows passing the battery plausibility rules.
WITH p AS (
  SELECT mastr_nummer,
         arg_max_null(CASE WHEN regexp_full_match(replace(regexp_replace(nutzbare_speicherkapazitaet, '^\s+|\s+$', '', 'g'), ',', '.'),
                                             '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                      THEN replace(regexp_replace(nutzbare_speicherkapazitaet, '^\s+|\s+$', '', 'g'), ',', '.')::DOUBLE END,
                 record_no) AS cap
  FROM storage_plants WHERE mastr_nummer IS NOT NULL GROUP BY 1
), u AS (
  SELECT u.*, p.cap FROM storage_units u LEFT JOIN p ON p.mastr_nummer = u.spe_mastr_nummer
)
SELECT einheit_mastr_nummer AS unit_id, technologie AS technology, cap AS capacity_kwh,
       nettonennleistung AS net_power_kw, netzbetreiberpruefung_status AS review_status
FROM u
WHERE technologie IS DISTINCT FROM 'Batterie'
   OR (batterietechnologie IS NOT NULL AND cap IS NOT NULL AND nettonennleistung IS NOT NULL
       AND nettonennleistung <> 0 AND cap / nettonennleistung BETWEEN 0.1 AND 15
       AND NOT (cap > 1000 AND coalesce(netzbetreiberpruefung_status = '0', false)))
