-- What each account still owes after the payments since it was assigned.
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
), r AS (
  SELECT coalesce(nullif(trim(split_part(cuenta, '-', 1)), ''), nullif(trim(split_part(cuenta2, '-', 1)), '')) AS k,
    replace(trim(coalesce(nullif(trim(cuenta), ''), cuenta2)), '-', '') AS account, identificacion, marca, origen,
    CAST(trunc(TRY_CAST(trim(Mod_init_cta) AS DECIMAL(24,6))) AS BIGINT) AS debt,
    CASE WHEN regexp_full_match(fecha_asignacion, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(fecha_asignacion AS DATE) END AS assigned
  FROM portfolio
), a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY debt DESC NULLS LAST, identificacion NULLS FIRST, marca NULLS FIRST,
    origen NULLS FIRST) AS rn FROM r WHERE k IS NOT NULL) WHERE rn = 1
), since AS (SELECT k, min(assigned) AS assigned FROM r GROUP BY k),
paid AS (
  SELECT n.k, sum(PAGO) AS paid FROM (SELECT DISTINCT k, account FROM r) n JOIN ledger ON replace(CUENTA, '-', '') = n.account
  JOIN since ON since.k = n.k WHERE since.assigned IS NULL OR FECHA_APLICACION >= since.assigned GROUP BY n.k
), j AS (SELECT a.*, coalesce(paid, 0) AS pagado FROM a LEFT JOIN paid ON a.k = paid.k)
SELECT k AS cuenta, identificacion, marca, origen, debt AS DEUDA_REAL, CAST(pagado AS DECIMAL(24,2)) AS pagado,
  CASE WHEN debt IS NOT NULL THEN CAST(CASE WHEN debt > pagado THEN debt - pagado ELSE 0 END AS DECIMAL(24,2)) END AS saldo,
  CASE WHEN pagado <= 0 THEN 'Sin Pago' WHEN pagado >= debt THEN 'Pago Total' ELSE 'Pago Parcial' END AS tipo_pago
FROM j
