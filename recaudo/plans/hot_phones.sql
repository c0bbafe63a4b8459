-- The 100 phones shared by the most debtors (portfolio and retail), then most accounts.
WITH p AS (
  SELECT identificacion AS debtor, replace(cuenta, '-', '') AS account, trim(u.v) AS phone
  FROM portfolio, UNNEST([celular1, celular2, celular3, celular4, celular5, celular6, celular7, celular8, celular9, celular10, fijo1, fijo2, fijo3, min]) u(v)
  UNION ALL
  SELECT 'R:' || Identificacion, Llave, trim(u.v) FROM retail, UNNEST([Telefono1, Telefono2]) u(v)
), c AS (
  SELECT phone, count(DISTINCT debtor) AS debtors, count(DISTINCT account) AS accounts FROM p
  WHERE ((regexp_full_match(phone, '[0-9]+') AND TRY_CAST(phone AS BIGINT) BETWEEN 3000000009 AND 3599999999) OR (regexp_full_match(phone, '[0-9]+') AND TRY_CAST(phone AS BIGINT) BETWEEN 6010000009 AND 6089999999)) GROUP BY phone
)
SELECT CAST(row_number() OVER (ORDER BY debtors DESC, accounts DESC, phone) AS INTEGER) AS rank, phone, debtors, accounts
FROM c ORDER BY debtors DESC, accounts DESC, phone LIMIT 100
