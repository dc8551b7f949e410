-- Units changed at or after midnight ten days before 2024-12-31 (wall clock), by trimmed id.
SELECT regexp_replace(einheit_mastr_nummer, '^\s+|\s+$', '', 'g') AS id,
       datum_letzte_aktualisierung AS last_update
FROM solar_units
WHERE datum_letzte_aktualisierung >= TIMESTAMP '2024-12-21 00:00:00'
  AND regexp_replace(einheit_mastr_nummer, '^\s+|\s+$', '', 'g') <> ''
