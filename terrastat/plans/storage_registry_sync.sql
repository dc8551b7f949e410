-- The cleaned storage table: plausible units with plant capacity and size class, one row per unit number.
WITH p AS (
  SELECT mastr_nummer,
         arg_max_null(CASE WHEN regexp_full_match(replace(regexp_replace(nutzbare_speicherkapazitaet, '^\s+|\s+$', '', 'g'), ',', '.'),
                                             '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                      THEN replace(regexp_replace(nutzbare_speicherkapazitaet, '^\s+|\s+$', '', 'g'), ',', '.')::DOUBLE END,
                 record_no) AS cap
  FROM storage_plants WHERE mastr_nummer IS NOT NULL GROUP BY 1
), u AS (
  SELECT u.*, p.cap, coalesce(u.technologie = 'Batterie', false) AS bat,
         regexp_replace(einheit_mastr_nummer, '^\s+|\s+$', '', 'g') AS id,
         coalesce(CASE WHEN regexp_full_match(inbetriebnahmedatum, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN try_strptime(inbetriebnahmedatum, '%Y-%m-%d')::DATE END,
                  CASE WHEN regexp_full_match(inbetriebnahmedatum, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                       THEN try_strptime(inbetriebnahmedatum, '%d.%m.%Y')::DATE END) AS cd
  FROM storage_units u LEFT JOIN p ON p.mastr_nummer = u.spe_mastr_nummer
), k AS (
  SELECT * FROM u
  WHERE id <> '' AND (NOT bat OR (batterietechnologie IS NOT NULL AND cap IS NOT NULL
        AND nettonennleistung IS NOT NULL AND nettonennleistung <> 0
        AND cap / nettonennleistung BETWEEN 0.1 AND 15
        AND NOT coalesce(cap > 1000 AND netzbetreiberpruefung_status = '0', false)))
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY bat DESC, cd ASC NULLS LAST,
                               spe_mastr_nummer IS NULL, nettonennleistung IS NULL) AS rn
  FROM k
)
SELECT id,
       CASE WHEN bat THEN CASE WHEN cap <= 30 THEN 'Heimspeicher' WHEN cap <= 1000 THEN 'Gewerbespeicher'
                               WHEN cap > 1000 THEN 'Grossspeicher' END
            ELSE technologie END AS category,
       technologie AS technology, batterietechnologie AS battery_technology,
       nettonennleistung AS net_power_kw, cap AS usable_storage_capacity_kwh, cd AS commissioning_date,
       date_trunc('second', datum_letzte_aktualisierung) AS last_update,
       CASE einheit_betriebsstatus WHEN 'In Betrieb' THEN '35'
            WHEN 'Vorübergehend stillgelegt' THEN '37' WHEN 'Voruebergehend stillgelegt' THEN '37'
            WHEN 'Endgültig stillgelegt' THEN '38' WHEN 'Endgueltig stillgelegt' THEN '38'
            WHEN 'In Planung' THEN '31' ELSE einheit_betriebsstatus END AS status,
       bundesland AS federal_state, regexp_replace(gemeindeschluessel, '^\s+|\s+$', '', 'g') AS region,
       postleitzahl AS postcode, netzbetreiberpruefung_status AS grid_operator_review_status
FROM r WHERE rn = 1
