-- One row per distinct usable payment (source, account, date, amount).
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
)
SELECT * FROM ledger
