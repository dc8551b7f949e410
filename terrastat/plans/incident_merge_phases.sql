-- Parking messages merged per poll and incident.
WITH m AS (
  SELECT DISTINCT ON (poll_id, name) * FROM traffic_infos
  WHERE contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'falschparker')
), r AS (
  SELECT poll_id, name, regexp_replace(name, '-F[0-9]+$', '') AS incident_id,
         coalesce(try_cast(nullif(regexp_extract(name, '-F([0-9]+)$', 1), '') AS INTEGER), 0) AS phase,
         title, description,
         try_cast(time_start AS TIMESTAMPTZ) AS ts,
         try_cast(time_end AS TIMESTAMPTZ) AS te,
         related_lines, related_stops
  FROM m
), l AS (
  SELECT poll_id, incident_id, string_agg(DISTINCT x, ',' ORDER BY x) AS lines
  FROM (SELECT poll_id, incident_id, unnest(related_lines) AS x FROM r) WHERE x IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT poll_id, incident_id, string_agg(DISTINCT x, ',' ORDER BY x) AS stops
  FROM (SELECT poll_id, incident_id, unnest(related_stops)::VARCHAR AS x FROM r) WHERE x IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT poll_id, incident_id, arg_max_null(title, (phase, name)) AS title, arg_max_null(description, (phase, name)) AS description,
         min(ts) AS date_start, max(te) AS date_end, count(DISTINCT name)::BIGINT AS phases
  FROM r GROUP BY 1, 2
)
SELECT g.poll_id, g.incident_id, g.title, g.description, g.date_start, g.date_end,
       coalesce(l.lines, '') AS lines, coalesce(s.stops, '') AS stops, g.phases
FROM g LEFT JOIN l USING (poll_id, incident_id) LEFT JOIN s USING (poll_id, incident_id)
