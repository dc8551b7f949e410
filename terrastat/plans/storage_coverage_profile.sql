-- Rows surviving each stage of storage enrichment and plausibility checks.
WITH p AS (
  SELECT mastr_nummer,
         arg_max_null(CASE WHEN regexp_full_match(replace(regexp_replace(nutzbare_speicherkapazitaet, '^\s+|\s+$', '', 'g'), ',', '.'),
                                             '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                      THEN replace(regexp_replace(nutzbare_speicherkapazitaet, '^\s+|\s+$', '', 'g'), ',', '.')::DOUBLE END,
                 record_no) AS cap
  FROM storage_plants WHERE mastr_nummer IS NOT NULL GROUP BY 1
), u AS (
  SELECT u.*, p.cap,
         coalesce(u.technologie = 'Batterie', false) AS bat,
         coalesce(batterietechnologie IS NOT NULL AND cap IS NOT NULL AND nettonennleistung IS NOT NULL
                  AND nettonennleistung <> 0 AND cap / nettonennleistung BETWEEN 0.1 AND 15, false) AS ratio_ok,
         NOT coalesce(cap > 1000 AND netzbetreiberpruefung_status = '0', false) AS size_ok,
         regexp_replace(einheit_mastr_nummer, '^\s+|\s+$', '', 'g') AS tid
  FROM storage_units u LEFT JOIN p ON p.mastr_nummer = u.spe_mastr_nummer
), c AS (
  SELECT count(*) AS input, count(cap) AS with_capacity, count_if(bat) AS batteries,
         count_if(bat AND ratio_ok) AS battery_ratio_ok, count_if(bat AND ratio_ok AND size_ok) AS battery_size_ok,
         count_if(NOT bat OR (ratio_ok AND size_ok)) AS plausible,
         count(DISTINCT CASE WHEN (NOT bat OR (ratio_ok AND size_ok)) AND tid <> '' THEN tid END) AS unique_units
  FROM u
), l AS (
  UNPIVOT c ON input, with_capacity, batteries, battery_ratio_ok, battery_size_ok, plausible, unique_units
  INTO NAME stage VALUE rows
)
SELECT stage, rows::BIGINT AS rows,
       CASE WHEN (SELECT input FROM c) > 0
            THEN round_even(rows::DECIMAL(20,0) / (SELECT input FROM c), 4)::DOUBLE END AS share
FROM l
