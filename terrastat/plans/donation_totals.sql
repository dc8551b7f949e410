WITH objects AS MATERIALIZED (SELECT record_no, body::JSON AS body FROM raw_records WHERE feed = 'ledgers'),
ledgers AS (
  SELECT body->>'organisation' AS organisation, (body->>'year')::BIGINT AS year,
         arg_max(from_json(body->'accountBalances', '[{"account":"BIGINT","balance":"DOUBLE"}]'), record_no) AS entries
  FROM objects GROUP BY ALL)
SELECT organisation, year, round_even(list_filter(entries, lambda e: e.account = 40400)[1].balance / 100, 0)::BIGINT AS euros
FROM ledgers WHERE list_filter(entries, lambda e: e.account = 40400)[1].balance IS NOT NULL
