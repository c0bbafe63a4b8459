-- The latest month's assignment report per account of the four sources, as of 2026-02-01.
WITH sr AS (
  SELECT *, replace(replace(col_2, '.', ''), '-', '') AS cuenta_k,
    CAST(try_strptime(trim(col_57), '%d/%m/%Y') AS DATE) AS fecha
  FROM snapshots
), r AS (
  SELECT * FROM sr WHERE col_3 IN ('ASCARD', 'BSCS', 'RR', 'SGA') AND fecha IS NOT NULL
), m AS (SELECT strftime(max(fecha), '%Y-%m') AS ym FROM r),
rm AS (SELECT r.*, CAST(day(fecha) AS INTEGER) AS d FROM r, m WHERE strftime(fecha, '%Y-%m') = m.ym),
mm AS (SELECT max(d) AS M FROM rm),
agg AS (
  SELECT cuenta_k, list(DISTINCT d) AS days, max(d) AS last, min(fecha) AS first_date, max(fecha) AS last_date,
    count(DISTINCT d) AS assigned
  FROM rm GROUP BY cuenta_k
), f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cuenta_k ORDER BY fecha ASC,
    col_1 ASC NULLS FIRST, col_2 ASC NULLS FIRST, col_3 ASC NULLS FIRST, col_5 ASC NULLS FIRST, col_6 ASC NULLS FIRST, col_7 ASC NULLS FIRST, col_9 ASC NULLS FIRST, col_12 ASC NULLS FIRST, col_13 ASC NULLS FIRST, col_26 ASC NULLS FIRST, col_27 ASC NULLS FIRST, col_43 ASC NULLS FIRST) AS frn FROM rm) WHERE frn = 1
), j AS (
  SELECT f.*, agg.days, agg.last, agg.first_date, agg.last_date, agg.assigned, mm.M,
    CASE WHEN CASE
    WHEN col_5 = 'Y' AND col_3 = 'BSCS' THEN 'Potencial'
    WHEN col_5 = 'Y' AND col_3 IN ('RR', 'SGA') THEN 'Churn'
    WHEN col_5 = 'Y' AND col_3 = 'ASCARD' THEN 'Provision'
    WHEN col_6 = 'Y' AND col_3 = 'BSCS' THEN 'Prepotencial'
    WHEN col_6 = 'Y' AND col_3 IN ('RR', 'SGA') THEN 'Prechurn'
    WHEN col_6 = 'Y' AND col_3 = 'ASCARD' THEN 'Preprovision'
    WHEN col_7 = 'Y' THEN 'Castigo'
    WHEN col_5 = 'N' AND col_6 = 'N' AND col_7 = 'N' AND col_43 = 'Y' THEN 'Potencial a Castigar'
    ELSE col_13 END IN ('120', '150', '180') THEN '120 - 180'
    WHEN CASE
    WHEN col_5 = 'Y' AND col_3 = 'BSCS' THEN 'Potencial'
    WHEN col_5 = 'Y' AND col_3 IN ('RR', 'SGA') THEN 'Churn'
    WHEN col_5 = 'Y' AND col_3 = 'ASCARD' THEN 'Provision'
    WHEN col_6 = 'Y' AND col_3 = 'BSCS' THEN 'Prepotencial'
    WHEN col_6 = 'Y' AND col_3 IN ('RR', 'SGA') THEN 'Prechurn'
    WHEN col_6 = 'Y' AND col_3 = 'ASCARD' THEN 'Preprovision'
    WHEN col_7 = 'Y' THEN 'Castigo'
    WHEN col_5 = 'N' AND col_6 = 'N' AND col_7 = 'N' AND col_43 = 'Y' THEN 'Potencial a Castigar'
    ELSE col_13 END = 'Prepotencial' AND col_3 = 'BSCS'
      AND col_12 IN ('PrePotencial Convergente Masivo_2', 'PrePotencial Convergente Pyme_2') THEN 'Prepotencial Especial'
    ELSE CASE
    WHEN col_5 = 'Y' AND col_3 = 'BSCS' THEN 'Potencial'
    WHEN col_5 = 'Y' AND col_3 IN ('RR', 'SGA') THEN 'Churn'
    WHEN col_5 = 'Y' AND col_3 = 'ASCARD' THEN 'Provision'
    WHEN col_6 = 'Y' AND col_3 = 'BSCS' THEN 'Prepotencial'
    WHEN col_6 = 'Y' AND col_3 IN ('RR', 'SGA') THEN 'Prechurn'
    WHEN col_6 = 'Y' AND col_3 = 'ASCARD' THEN 'Preprovision'
    WHEN col_7 = 'Y' THEN 'Castigo'
    WHEN col_5 = 'N' AND col_6 = 'N' AND col_7 = 'N' AND col_43 = 'Y' THEN 'Potencial a Castigar'
    ELSE col_13 END END AS marca_r, TRY_CAST(trim(col_9) AS DECIMAL(24,6)) AS bal9,
    CASE WHEN col_3 = 'RR' THEN col_2 ELSE coalesce(col_27, '0') END AS ref
  FROM f JOIN agg ON f.cuenta_k IS NOT DISTINCT FROM agg.cuenta_k, mm
)
SELECT col_1 AS "DOCUMENTO", col_2 || '-' AS "CUENTA", cuenta_k || '-' AS "CUENTA_NEXT", marca_r AS "MARCA",
  col_3 AS "CRM", CASE WHEN bal9 IS NULL THEN NULL WHEN bal9 <= 20000 THEN '1 Menos a 20 mil' WHEN bal9 <= 50000 THEN '2 Entre 20 a 50 mil' WHEN bal9 <= 100000 THEN '3 Entre 50 a 100 mil' WHEN bal9 <= 150000 THEN '4 Entre 100 a 150 mil' WHEN bal9 <= 200000 THEN '5 Entre 150 mil a 200 mil' WHEN bal9 <= 300000 THEN '6 Entre 200 mil a 300 mil' WHEN bal9 <= 500000 THEN '7 Entre 300 mil a 500 mil' WHEN bal9 <= 1000000 THEN '8 Entre 500 mil a 1 Millón' WHEN bal9 <= 2000000 THEN '9 Entre 1 a 2 millones' ELSE '9.1 Mayor a 2 millones' END AS "RANGO DEUDA", replace(regexp_replace(CAST(bal9 AS VARCHAR), '[.]?0*$', ''), '.', ',') AS "VALOR DEUDA",
  first_date AS "FECHA INGRESO", CASE WHEN last = M THEN NULL ELSE last_date + 1 END AS "FECHA RETIRO",
  col_26 AS "FECHA VENCIMIENTO", date_diff('day', TRY_CAST(col_26 AS DATE), DATE '2026-02-01') AS "DIAS DE MORA",
  CAST(assigned AS INTEGER) AS "DIAS ASIGNADA", CAST(greatest(M - last, 0) AS INTEGER) AS "DIAS RETIRADA",
  ref AS "REFERENCIA", CASE WHEN length(ref) > 3 THEN 'Con referencia' ELSE 'Sin Referencia' END AS "FILTRO REFERENCIA",
  CAST(day(first_date) AS INTEGER) AS "Date_min",
  CASE WHEN list_contains(days, 1) THEN 'Asignada' WHEN 1 > last AND 1 <= M THEN 'Retirada' ELSE '' END AS Dia_1, CASE WHEN list_contains(days, 2) THEN 'Asignada' WHEN 2 > last AND 2 <= M THEN 'Retirada' ELSE '' END AS Dia_2, CASE WHEN list_contains(days, 3) THEN 'Asignada' WHEN 3 > last AND 3 <= M THEN 'Retirada' ELSE '' END AS Dia_3, CASE WHEN list_contains(days, 4) THEN 'Asignada' WHEN 4 > last AND 4 <= M THEN 'Retirada' ELSE '' END AS Dia_4, CASE WHEN list_contains(days, 5) THEN 'Asignada' WHEN 5 > last AND 5 <= M THEN 'Retirada' ELSE '' END AS Dia_5, CASE WHEN list_contains(days, 6) THEN 'Asignada' WHEN 6 > last AND 6 <= M THEN 'Retirada' ELSE '' END AS Dia_6, CASE WHEN list_contains(days, 7) THEN 'Asignada' WHEN 7 > last AND 7 <= M THEN 'Retirada' ELSE '' END AS Dia_7, CASE WHEN list_contains(days, 8) THEN 'Asignada' WHEN 8 > last AND 8 <= M THEN 'Retirada' ELSE '' END AS Dia_8, CASE WHEN list_contains(days, 9) THEN 'Asignada' WHEN 9 > last AND 9 <= M THEN 'Retirada' ELSE '' END AS Dia_9, CASE WHEN list_contains(days, 10) THEN 'Asignada' WHEN 10 > last AND 10 <= M THEN 'Retirada' ELSE '' END AS Dia_10, CASE WHEN list_contains(days, 11) THEN 'Asignada' WHEN 11 > last AND 11 <= M THEN 'Retirada' ELSE '' END AS Dia_11, CASE WHEN list_contains(days, 12) THEN 'Asignada' WHEN 12 > last AND 12 <= M THEN 'Retirada' ELSE '' END AS Dia_12, CASE WHEN list_contains(days, 13) THEN 'Asignada' WHEN 13 > last AND 13 <= M THEN 'Retirada' ELSE '' END AS Dia_13, CASE WHEN list_contains(days, 14) THEN 'Asignada' WHEN 14 > last AND 14 <= M THEN 'Retirada' ELSE '' END AS Dia_14, CASE WHEN list_contains(days, 15) THEN 'Asignada' WHEN 15 > last AND 15 <= M THEN 'Retirada' ELSE '' END AS Dia_15, CASE WHEN list_contains(days, 16) THEN 'Asignada' WHEN 16 > last AND 16 <= M THEN 'Retirada' ELSE '' END AS Dia_16, CASE WHEN list_contains(days, 17) THEN 'Asignada' WHEN 17 > last AND 17 <= M THEN 'Retirada' ELSE '' END AS Dia_17, CASE WHEN list_contains(days, 18) THEN 'Asignada' WHEN 18 > last AND 18 <= M THEN 'Retirada' ELSE '' END AS Dia_18, CASE WHEN list_contains(days, 19) THEN 'Asignada' WHEN 19 > last AND 19 <= M THEN 'Retirada' ELSE '' END AS Dia_19, CASE WHEN list_contains(days, 20) THEN 'Asignada' WHEN 20 > last AND 20 <= M THEN 'Retirada' ELSE '' END AS Dia_20, CASE WHEN list_contains(days, 21) THEN 'Asignada' WHEN 21 > last AND 21 <= M THEN 'Retirada' ELSE '' END AS Dia_21, CASE WHEN list_contains(days, 22) THEN 'Asignada' WHEN 22 > last AND 22 <= M THEN 'Retirada' ELSE '' END AS Dia_22, CASE WHEN list_contains(days, 23) THEN 'Asignada' WHEN 23 > last AND 23 <= M THEN 'Retirada' ELSE '' END AS Dia_23, CASE WHEN list_contains(days, 24) THEN 'Asignada' WHEN 24 > last AND 24 <= M THEN 'Retirada' ELSE '' END AS Dia_24, CASE WHEN list_contains(days, 25) THEN 'Asignada' WHEN 25 > last AND 25 <= M THEN 'Retirada' ELSE '' END AS Dia_25, CASE WHEN list_contains(days, 26) THEN 'Asignada' WHEN 26 > last AND 26 <= M THEN 'Retirada' ELSE '' END AS Dia_26, CASE WHEN list_contains(days, 27) THEN 'Asignada' WHEN 27 > last AND 27 <= M THEN 'Retirada' ELSE '' END AS Dia_27, CASE WHEN list_contains(days, 28) THEN 'Asignada' WHEN 28 > last AND 28 <= M THEN 'Retirada' ELSE '' END AS Dia_28, CASE WHEN list_contains(days, 29) THEN 'Asignada' WHEN 29 > last AND 29 <= M THEN 'Retirada' ELSE '' END AS Dia_29, CASE WHEN list_contains(days, 30) THEN 'Asignada' WHEN 30 > last AND 30 <= M THEN 'Retirada' ELSE '' END AS Dia_30, CASE WHEN list_contains(days, 31) THEN 'Asignada' WHEN 31 > last AND 31 <= M THEN 'Retirada' ELSE '' END AS Dia_31
FROM j WHERE marca_r IS NOT NULL AND marca_r <> 'Castigo'
