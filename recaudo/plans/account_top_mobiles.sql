-- Each account's three lowest distinct valid mobiles, with its smallest debtor id.
WITH r AS (SELECT replace(cuenta, '-', '') AS acct, identificacion, celular1, celular2, celular3, celular4, celular5, celular6, celular7, celular8, celular9, celular10 FROM portfolio),
ids AS (SELECT acct, min(identificacion) AS identificacion FROM r GROUP BY acct),
ph AS (
  SELECT DISTINCT acct, trim(s.v) AS phone FROM r, UNNEST([celular1, celular2, celular3, celular4, celular5, celular6, celular7, celular8, celular9, celular10]) s(v) WHERE (regexp_full_match(trim(s.v), '[0-9]+') AND TRY_CAST(trim(s.v) AS BIGINT) BETWEEN 3000000009 AND 3599999999)
), rk AS (SELECT *, row_number() OVER (PARTITION BY acct ORDER BY phone) AS rn FROM ph)
SELECT rk.acct AS cuenta, ids.identificacion,
  max(CASE WHEN rn = 1 THEN phone END) AS phone1, max(CASE WHEN rn = 2 THEN phone END) AS phone2,
  max(CASE WHEN rn = 3 THEN phone END) AS phone3
FROM rk JOIN ids ON rk.acct IS NOT DISTINCT FROM ids.acct GROUP BY rk.acct, ids.identificacion
