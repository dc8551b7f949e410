WITH lines AS MATERIALIZED (SELECT feed, record_no, body FROM raw_records WHERE feed IN ('co2_ice', 'co2_modern')),
samples AS (SELECT regexp_split_to_array(trim(body), '\s+') AS f FROM lines WHERE feed = 'co2_ice'),
ice AS (
  SELECT round_even(try_cast(f[6] AS DOUBLE), 0)::INT AS year, try_cast(f[7] AS DECIMAL(18, 6)) AS ppm FROM samples
  WHERE len(f) = 7 AND f[1] IN ('DE08', 'DE08-2', 'DSS')
    AND try_cast(f[6] AS DOUBLE) IS NOT NULL AND try_cast(f[7] AS DOUBLE) IS NOT NULL),
measured AS (
  SELECT try_cast(trim(split_part(body, ',', 1)) AS INT) AS year,
         arg_max(try_cast(trim(split_part(body, ',', 2)) AS DOUBLE), record_no) AS mean
  FROM lines WHERE feed = 'co2_modern' AND regexp_matches(body, '^\s*[0-9]+\s*,') GROUP BY 1)
SELECT year, round_even((100 * sum(ppm))::DOUBLE / count(*), 0) / 100 AS mean,
       'Law Dome ice cores DE08, DE08-2 and DSS (Etheridge et al. 1996)' AS source
FROM ice WHERE year < 1979 GROUP BY 1
UNION ALL
SELECT year, mean, 'NOAA Global Monitoring Laboratory, global marine surface annual mean' FROM measured WHERE year >= 1979
