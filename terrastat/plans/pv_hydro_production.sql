WITH cells AS (SELECT file, row, col, text FROM balance_cells WHERE sheet = 'Erzeugung'),
headers AS (
  SELECT file, min(col) AS col, CASE WHEN text LIKE 'Photo-%' THEN 'pv' ELSE 'wasserkraft' END AS type FROM cells
  WHERE row = 7 AND replace(text, chr(10), ' ') IN ('Photo- voltaik (7)', 'Summe Wasser- kraft') GROUP BY file, text),
marks AS (
  SELECT h.file, h.type, m.row, u.text = 'GWh' AS energy FROM headers h
  JOIN cells m ON m.file = h.file AND m.col = 0 AND m.text = 'Einheit'
  LEFT JOIN cells u ON u.file = h.file AND u.col = h.col AND u.row = m.row),
figures AS (
  SELECT h.file, h.type, (try_cast(d.text AS DATE) + INTERVAL 1 MONTH)::DATE AS date, try_cast(v.text AS DECIMAL(18, 6)) * 0.001 AS value,
         arg_max(m.energy, m.row) AS energy
  FROM headers h JOIN cells v ON v.file = h.file AND v.col = h.col JOIN cells d ON d.file = h.file AND d.col = 0 AND d.row = v.row
  JOIN marks m ON m.file = h.file AND m.type = h.type AND m.row < v.row
  WHERE try_cast(d.text AS DATE) IS NOT NULL AND try_cast(v.text AS DOUBLE) IS NOT NULL
  GROUP BY h.file, h.type, v.row, d.text, v.text),
months AS (SELECT date, type, arg_max(value, file) AS value FROM figures WHERE energy GROUP BY ALL)
SELECT date, type, round_even(value, 6)::DOUBLE AS value,
       CASE WHEN count(*) OVER year = 12 THEN round_even(sum(value) OVER year, 6)::DOUBLE END AS trailing_year, 'TWh' AS unit
FROM months WINDOW year AS (PARTITION BY type ORDER BY date ROWS 11 PRECEDING)
