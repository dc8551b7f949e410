WITH objects AS MATERIALIZED (SELECT body::JSON AS body FROM raw_records WHERE feed = 'emissions'),
delivered AS (
  SELECT trim(body->>'Region') AS region, trim(body->>'Sektor') AS sector, trim(body->>'Einteilung') AS type,
         trim(body->>'Quelle') AS inventory, trim(body->>'Datenstand') AS issued, trim(body->>'Jahr') AS year,
         try_cast(replace(trim(body->>'Werte'), ',', '.') AS DOUBLE) AS value FROM objects),
places AS (
  SELECT name, min(id) AS id FROM regions WHERE country = 'AT' AND layer = 'state' AND name IS NOT NULL GROUP BY 1
  UNION ALL SELECT 'Österreich', 'AT'),
sectors(label, code) AS (VALUES
  ('Gesamt', 'ksg'), ('Energie', 'ksg_energy'), ('Industrie', 'ksg_industry'), ('Verkehr', 'ksg_transport'),
  ('Gebäude', 'ksg_buildings'), ('Landwirtschaft', 'ksg_agriculture'), ('Abfallwirtschaft', 'ksg_waste'), ('F-Gase', 'ksg_fgases'))
SELECT 'THG' AS gas, CASE WHEN p.id = 'AT' THEN 'OLI 2025 (1990-2024)' ELSE 'BLI 2025 (1990-2023)' END AS source,
       year::INT AS year, try_strptime(issued, '%d.%m.%Y') AS "update", round_even(value, 0)::BIGINT AS value,
       'AT' AS country, p.id AS region, s.code AS category, d.type
FROM delivered d JOIN places p ON p.name = d.region JOIN sectors s ON s.label = d.sector
WHERE inventory IN ('BLI 2025 (1990-2023)', 'OLI 2025 (1990-2024)')
  AND d.type IN ('Gesamt', 'KSG', 'EH', 'EH Abgrenzung ab 2013') AND value IS NOT NULL AND regexp_full_match(year, '[0-9]{4}')
