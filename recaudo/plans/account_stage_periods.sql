-- Since when and until when each account was in which stage.
WITH sr AS (
  SELECT *, replace(replace(col_2, '.', ''), '-', '') AS cuenta_k,
    CAST(try_strptime(trim(col_57), '%d/%m/%Y') AS DATE) AS fecha
  FROM snapshots
), r AS (SELECT * FROM sr WHERE col_3 IN ('ASCARD', 'BSCS', 'RR', 'SGA') AND fecha IS NOT NULL), g AS (
  SELECT *, count(*) OVER w AS copies, row_number() OVER (PARTITION BY cuenta_k, fecha ORDER BY
    col_1 DESC NULLS LAST, col_2 DESC NULLS LAST, col_3 DESC NULLS LAST, col_4 DESC NULLS LAST, col_5 DESC NULLS LAST, col_6 DESC NULLS LAST, col_7 DESC NULLS LAST, col_8 DESC NULLS LAST, col_9 DESC NULLS LAST, col_10 DESC NULLS LAST, col_11 DESC NULLS LAST, col_12 DESC NULLS LAST, col_13 DESC NULLS LAST, col_14 DESC NULLS LAST, col_15 DESC NULLS LAST, col_16 DESC NULLS LAST, col_17 DESC NULLS LAST, col_18 DESC NULLS LAST, col_19 DESC NULLS LAST, col_20 DESC NULLS LAST, col_21 DESC NULLS LAST, col_22 DESC NULLS LAST, col_23 DESC NULLS LAST, col_24 DESC NULLS LAST, col_25 DESC NULLS LAST, col_26 DESC NULLS LAST, col_27 DESC NULLS LAST, col_28 DESC NULLS LAST, col_29 DESC NULLS LAST, col_30 DESC NULLS LAST, col_31 DESC NULLS LAST, col_32 DESC NULLS LAST, col_33 DESC NULLS LAST, col_34 DESC NULLS LAST, col_35 DESC NULLS LAST, col_36 DESC NULLS LAST, col_37 DESC NULLS LAST, col_38 DESC NULLS LAST, col_39 DESC NULLS LAST, col_40 DESC NULLS LAST, col_41 DESC NULLS LAST, col_42 DESC NULLS LAST, col_43 DESC NULLS LAST, col_44 DESC NULLS LAST, col_45 DESC NULLS LAST, col_46 DESC NULLS LAST, col_47 DESC NULLS LAST, col_48 DESC NULLS LAST, col_49 DESC NULLS LAST, col_50 DESC NULLS LAST, col_51 DESC NULLS LAST, col_52 DESC NULLS LAST, col_53 DESC NULLS LAST, col_54 DESC NULLS LAST, col_55 DESC NULLS LAST, col_56 DESC NULLS LAST, col_57 DESC NULLS LAST) AS rn
  FROM r WINDOW w AS (PARTITION BY cuenta_k, fecha)
),
b AS (
  SELECT fecha, cuenta_k, col_3 AS CRM, CASE WHEN CASE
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
    ELSE col_13 END END AS MARCA,
    CAST(trunc(TRY_CAST(trim(col_9) AS DECIMAL(24,6))) AS BIGINT) AS debt
  FROM g WHERE rn = 1
), marked AS (
  SELECT *, CASE WHEN lag(fecha) OVER w = fecha - 1 AND lag(MARCA) OVER w IS NOT DISTINCT FROM MARCA THEN 0 ELSE 1 END AS starts
  FROM b WINDOW w AS (PARTITION BY cuenta_k ORDER BY fecha)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY cuenta_k ORDER BY fecha) AS period FROM marked
), p AS (
  SELECT cuenta_k, period, min(fecha) AS desde, max(fecha) AS hasta, CAST(count(*) AS INTEGER) AS dias, arg_min_null(MARCA, fecha) AS etapa,
    arg_min_null(debt, fecha) AS saldo_inicial, arg_max_null(debt, fecha) AS saldo_final
  FROM numbered GROUP BY ALL
)
SELECT cuenta_k AS cuenta, desde, hasta, dias, etapa, lag(etapa) OVER (PARTITION BY cuenta_k ORDER BY desde) AS etapa_anterior,
  saldo_inicial, saldo_final, hasta = (SELECT max(fecha) FROM r) AS vigente
FROM p
