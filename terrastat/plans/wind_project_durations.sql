WITH texts AS (
  SELECT bundesland, unnest(['antrag', 'genehmigung', 'inbetriebnahme']) AS step, row_number() OVER () AS n,
         unnest([datum_antrag, datum_genehmigung, datum_inbetriebnahme]) AS text FROM wind_turbines),
dates AS (
  SELECT bundesland, n, step, CASE
    WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(text, '%Y-%m-%d')::DATE
    WHEN regexp_full_match(text, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(text, '%d.%m.%Y')::DATE END AS date
  FROM texts),
turbines AS (
  SELECT bundesland, n, any_value(date) FILTER (step = 'antrag') AS applied, any_value(date) FILTER (step = 'genehmigung') AS permitted,
         any_value(date) FILTER (step = 'inbetriebnahme') AS running FROM dates GROUP BY ALL)
SELECT bundesland AS federal_state, year(running)::INT AS year, count(*) AS turbines,
       median(permitted - applied) FILTER (permitted >= applied)::DOUBLE AS median_permit_days,
       median(running - permitted) FILTER (running >= permitted)::DOUBLE AS median_build_days
FROM turbines WHERE running IS NOT NULL GROUP BY ALL
