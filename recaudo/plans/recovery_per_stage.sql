-- Accounts, assigned debt, paying accounts, amount paid and recovery rate per stage and source.
WITH pay AS (
  SELECT trim(CUENTA) AS CUENTA, TRY_CAST(regexp_replace(trim(PAGO), '[$ ,]', '', 'g') AS DECIMAL(24,2)) AS PAGO, CAST(try_strptime(trim(FECHA_APLICACION), '%Y-%m-%d') AS DATE) AS FECHA_APLICACION, 'FO' AS ARCHIVO, source_file FROM pay_fo
  UNION ALL
  SELECT trim(Cuenta), TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(trim(Pago), '[$ ,]', '', 'g'), '-?[0-9]{1,3}(\.[0-9]{3})+') THEN replace(regexp_replace(trim(Pago), '[$ ,]', '', 'g'), '.', '') ELSE regexp_replace(trim(Pago), '[$ ,]', '', 'g') END AS DECIMAL(24,2)), CAST(try_strptime(trim(Fecha), '%d/%m/%Y') AS DATE), 'RR', source_file FROM pay_rr
  UNION ALL
  SELECT trim(CUSTCODE), TRY_CAST(regexp_replace(trim(CACHKAMT), '[$ ,]', '', 'g') AS DECIMAL(24,2)), CAST(try_strptime(trim(FECHA), '%Y%m%d') AS DATE), 'PYR', source_file FROM pay_pyr
  UNION ALL
  SELECT trim(NUMERO_CREDITO), TRY_CAST(regexp_replace(trim(MONTO_PAGO), '[$ ,]', '', 'g') AS DECIMAL(24,2)), CAST(try_strptime(trim(FECHA), '%Y-%m-%d %H:%M:%S') AS DATE), 'PYR_ASC', source_file FROM pay_pyr_asc
), ledger AS (
  SELECT ARCHIVO, CUENTA, FECHA_APLICACION, PAGO, CAST(count(*) AS INTEGER) AS n_rows,
    CAST(count(DISTINCT source_file) AS INTEGER) AS n_files, min(source_file) AS first_file
  FROM pay WHERE NOT (CUENTA IS NULL OR CUENTA = '' OR PAGO IS NULL OR FECHA_APLICACION IS NULL) GROUP BY ALL
), acc AS (
  SELECT * FROM (
    SELECT replace(trim(cuenta), '-', '') AS account, marca, origen, CAST(trunc(TRY_CAST(trim(Mod_init_cta) AS DECIMAL(24,6))) AS BIGINT) AS debt,
      row_number() OVER (PARTITION BY replace(trim(cuenta), '-', '') ORDER BY CAST(trunc(TRY_CAST(trim(Mod_init_cta) AS DECIMAL(24,6))) AS BIGINT) DESC NULLS LAST,
        marca ASC NULLS FIRST, origen ASC NULLS FIRST) AS rn
    FROM portfolio WHERE cuenta IS NOT NULL AND replace(trim(cuenta), '-', '') <> ''
  ) WHERE rn = 1
),
paid AS (SELECT replace(CUENTA, '-', '') AS account, sum(PAGO) AS paid FROM ledger GROUP BY 1),
j AS (SELECT acc.*, paid.paid FROM acc LEFT JOIN paid USING (account)),
g AS (
  SELECT marca, origen, count(*) AS accounts, CAST(coalesce(sum(debt), 0) AS BIGINT) AS debt,
    count(paid) AS paid_accounts, CAST(coalesce(sum(paid), 0) AS DECIMAL(24,2)) AS total_paid
  FROM j GROUP BY ALL
)
SELECT *, CASE WHEN debt > 0 THEN CAST(total_paid AS DOUBLE) / debt END AS recovery_rate FROM g
