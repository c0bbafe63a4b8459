-- Each debtor's distinct accounts of stages 30, potencial, prechurn, castigo as sorted 'acct_' text.
WITH a AS (
  SELECT DISTINCT identificacion, replace(cuenta, '-', '') || '_' AS acct FROM portfolio
  WHERE marca IN ('30', 'potencial', 'prechurn', 'castigo') AND cuenta IS NOT NULL AND replace(cuenta, '-', '') <> ''
)
SELECT identificacion AS Identificacion, array_to_string(list_sort(list(acct)), ';') AS Cuentas,
  CAST(count(*) AS INTEGER) AS n_accounts
FROM a GROUP BY identificacion
