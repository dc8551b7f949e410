-- Units and net power per federal state, decoded plant type and decoded status.
WITH u AS (
  SELECT bundesland AS federal_state,
         CASE art_der_solaranlage
           WHEN 'Gebäudesolaranlage' THEN '853' WHEN 'Freiflächensolaranlage' THEN '852'
           WHEN 'Sonstige Solaranlage' THEN '2484'
           WHEN 'Steckerfertige Solaranlage (sog. Balkonkraftwerk)' THEN '2961'
           WHEN 'Großparkplatz' THEN '3058' WHEN 'Gewässer' THEN '3002'
           ELSE art_der_solaranlage END AS type,
         CASE einheit_betriebsstatus
           WHEN 'In Betrieb' THEN '35'
           WHEN 'Vorübergehend stillgelegt' THEN '37' WHEN 'Voruebergehend stillgelegt' THEN '37'
           WHEN 'Endgültig stillgelegt' THEN '38' WHEN 'Endgueltig stillgelegt' THEN '38'
           WHEN 'In Planung' THEN '31'
           ELSE einheit_betriebsstatus END AS status,
         CASE WHEN isnan(nettonennleistung) THEN NULL ELSE nettonennleistung END AS p
  FROM solar_units
  WHERE regexp_replace(einheit_mastr_nummer, '^\s+|\s+$', '', 'g') <> '')
SELECT federal_state, type, status, count(*)::BIGINT AS units,
       coalesce(round_even(sum(p::DECIMAL(30,8)), 3)::DOUBLE, 0.0) AS net_power_kw
FROM u GROUP BY 1, 2, 3
