WITH messages AS (
  SELECT regexp_replace(name, '-F[0-9]+$', '') AS incident, related_lines,
         regexp_replace(time_start, '([+-][0-9]{2})([0-9]{2})$', '\1:\2')::TIMESTAMPTZ AS start,
         regexp_replace(time_end, '([+-][0-9]{2})([0-9]{2})$', '\1:\2')::TIMESTAMPTZ AS stop
  FROM traffic_infos WHERE contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), 'falschparker')),
spans AS (SELECT incident, min(start) AS start, max(stop) AS stop FROM messages GROUP BY 1 HAVING max(stop) > min(start)),
hits AS (
  SELECT DISTINCT incident, line, timezone('Europe/Vienna', start) AS start, timezone('Europe/Vienna', stop) AS stop,
         epoch_us(start) AS a, epoch_us(stop) AS b
  FROM spans JOIN (SELECT incident, unnest(related_lines) AS line FROM messages) USING (incident) WHERE line IS NOT NULL),
months AS (
  SELECT *, unnest(generate_series(date_trunc('month', start), date_trunc('month', stop), INTERVAL 1 MONTH)) AS month FROM hits),
pieces AS (
  SELECT incident, line, month::DATE AS month, greatest(a, epoch_us(timezone('Europe/Vienna', month::TIMESTAMP))) AS a,
         least(b, epoch_us(timezone('Europe/Vienna', (month + INTERVAL 1 MONTH)::TIMESTAMP))) AS b FROM months),
points AS (
  SELECT line, month, t, sum(step) AS step FROM (
    SELECT line, month, a AS t, 1 AS step FROM pieces WHERE b > a UNION ALL SELECT line, month, b, -1 FROM pieces WHERE b > a)
  GROUP BY ALL),
held AS (
  SELECT line, month, lead(t) OVER w - t AS length, sum(step) OVER w AS open FROM points
  WINDOW w AS (PARTITION BY line, month ORDER BY t))
SELECT line, month, sum(length) FILTER (open > 0) / 60e6 AS minutes,
       (SELECT count(*) FROM pieces p WHERE p.line = held.line AND p.month = held.month AND p.b > p.a) AS incidents
FROM held GROUP BY ALL
