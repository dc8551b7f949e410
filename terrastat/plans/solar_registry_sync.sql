-- The cleaned solar unit table from one full delivery (rebuild mode).
SELECT regexp_replace(einheit_mastr_nummer, '^\s+|\s+$', '', 'g') AS id,
       'DE' AS country,
       name_stromerzeugungseinheit AS name,
       CASE einheit_betriebsstatus
         WHEN 'In Betrieb' THEN '35'
         WHEN 'Vorübergehend stillgelegt' THEN '37' WHEN 'Voruebergehend stillgelegt' THEN '37'
         WHEN 'Endgültig stillgelegt' THEN '38' WHEN 'Endgueltig stillgelegt' THEN '38'
         WHEN 'In Planung' THEN '31'
         ELSE einheit_betriebsstatus END AS status,
       CASE art_der_solaranlage
         WHEN 'Gebäudesolaranlage' THEN '853' WHEN 'Freiflächensolaranlage' THEN '852'
         WHEN 'Sonstige Solaranlage' THEN '2484'
         WHEN 'Steckerfertige Solaranlage (sog. Balkonkraftwerk)' THEN '2961'
         WHEN 'Großparkplatz' THEN '3058' WHEN 'Gewässer' THEN '3002'
         ELSE art_der_solaranlage END AS type,
       hauptausrichtung AS orientation,
       CASE WHEN regexp_full_match(inbetriebnahmedatum, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(inbetriebnahmedatum, '%Y-%m-%d')::DATE END AS commissioning_date,
       datum_letzte_aktualisierung::DATE AS last_update,
       CASE WHEN regexp_full_match(datum_endgueltige_stilllegung, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(datum_endgueltige_stilllegung, '%Y-%m-%d')::DATE END AS shutdown_date,
       CASE WHEN regexp_full_match(replace(regexp_replace(bruttoleistung, '^\s+|\s+$', '', 'g'), ',', '.'),
                                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN replace(regexp_replace(bruttoleistung, '^\s+|\s+$', '', 'g'), ',', '.')::DOUBLE END AS power_kw,
       nettonennleistung AS net_power_kw,
       CASE WHEN regexp_full_match(replace(regexp_replace(anzahl_module, '^\s+|\s+$', '', 'g'), ',', '.'),
                                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN floor(replace(regexp_replace(anzahl_module, '^\s+|\s+$', '', 'g'), ',', '.')::DOUBLE)::BIGINT
       END AS module_count,
       CASE WHEN speicher_am_gleichen_ort IS NULL THEN NULL
            ELSE speicher_am_gleichen_ort IN ('1', '1.0', 'true', 'True', 'ja', 'Ja') END AS storage_installed,
       bundesland AS federal_state, landkreis AS district, gemeinde AS municipality,
       regexp_replace(gemeindeschluessel, '^\s+|\s+$', '', 'g') AS region,
       postleitzahl AS postcode,
       netzbetreiberpruefung_status AS grid_operator_review_status
FROM solar_units
WHERE regexp_replace(einheit_mastr_nummer, '^\s+|\s+$', '', 'g') <> ''
