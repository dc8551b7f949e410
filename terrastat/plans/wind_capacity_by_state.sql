-- Operating turbines with a valid id and positive net power, per federal state.
WITH t AS (
  SELECT bundesland,
         CASE WHEN regexp_full_match(replace(regexp_replace(nettonennleistung, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(regexp_replace(nettonennleistung, '^\s+|\s+$', '', 'g'), ',', '.')::DOUBLE END AS p,
         CASE WHEN regexp_full_match(replace(regexp_replace(nabenhoehe, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN replace(regexp_replace(nabenhoehe, '^\s+|\s+$', '', 'g'), ',', '.')::DOUBLE END AS h
  FROM wind_turbines
  WHERE regexp_full_match(regexp_replace(einheit_mastr_nummer, '^\s+|\s+$', '', 'g'), 'SEE9[\p{L}\p{N}]*')
    AND einheit_betriebsstatus = 'In Betrieb'
)
SELECT bundesland AS federal_state, count(*)::BIGINT AS turbines,
       round_even(sum(p::DECIMAL(30,8)) / 1000, 3)::DOUBLE AS net_power_mw,
       round_even(avg(h), 1) AS mean_hub_height_m
FROM t WHERE p > 0 GROUP BY 1
