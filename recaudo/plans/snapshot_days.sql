-- One row per (account, snapshot day): copies, distinct versions and the greatest row's columns.
WITH sr AS (
  SELECT *, replace(replace(col_2, '.', ''), '-', '') AS cuenta_k,
    CAST(try_strptime(trim(col_57), '%d/%m/%Y') AS DATE) AS fecha
  FROM snapshots
), r AS (SELECT * FROM sr WHERE fecha IS NOT NULL), g AS (
  SELECT *, count(*) OVER w AS copies, row_number() OVER (PARTITION BY cuenta_k, fecha ORDER BY
    col_1 DESC NULLS LAST, col_2 DESC NULLS LAST, col_3 DESC NULLS LAST, col_4 DESC NULLS LAST, col_5 DESC NULLS LAST, col_6 DESC NULLS LAST, col_7 DESC NULLS LAST, col_8 DESC NULLS LAST, col_9 DESC NULLS LAST, col_10 DESC NULLS LAST, col_11 DESC NULLS LAST, col_12 DESC NULLS LAST, col_13 DESC NULLS LAST, col_14 DESC NULLS LAST, col_15 DESC NULLS LAST, col_16 DESC NULLS LAST, col_17 DESC NULLS LAST, col_18 DESC NULLS LAST, col_19 DESC NULLS LAST, col_20 DESC NULLS LAST, col_21 DESC NULLS LAST, col_22 DESC NULLS LAST, col_23 DESC NULLS LAST, col_24 DESC NULLS LAST, col_25 DESC NULLS LAST, col_26 DESC NULLS LAST, col_27 DESC NULLS LAST, col_28 DESC NULLS LAST, col_29 DESC NULLS LAST, col_30 DESC NULLS LAST, col_31 DESC NULLS LAST, col_32 DESC NULLS LAST, col_33 DESC NULLS LAST, col_34 DESC NULLS LAST, col_35 DESC NULLS LAST, col_36 DESC NULLS LAST, col_37 DESC NULLS LAST, col_38 DESC NULLS LAST, col_39 DESC NULLS LAST, col_40 DESC NULLS LAST, col_41 DESC NULLS LAST, col_42 DESC NULLS LAST, col_43 DESC NULLS LAST, col_44 DESC NULLS LAST, col_45 DESC NULLS LAST, col_46 DESC NULLS LAST, col_47 DESC NULLS LAST, col_48 DESC NULLS LAST, col_49 DESC NULLS LAST, col_50 DESC NULLS LAST, col_51 DESC NULLS LAST, col_52 DESC NULLS LAST, col_53 DESC NULLS LAST, col_54 DESC NULLS LAST, col_55 DESC NULLS LAST, col_56 DESC NULLS LAST, col_57 DESC NULLS LAST) AS rn
  FROM r WINDOW w AS (PARTITION BY cuenta_k, fecha)
),
v AS (SELECT cuenta_k, fecha, count(*) AS nv FROM (SELECT DISTINCT cuenta_k, fecha, col_1, col_2, col_3, col_4, col_5, col_6, col_7, col_8, col_9, col_10, col_11, col_12, col_13, col_14, col_15, col_16, col_17, col_18, col_19, col_20, col_21, col_22, col_23, col_24, col_25, col_26, col_27, col_28, col_29, col_30, col_31, col_32, col_33, col_34, col_35, col_36, col_37, col_38, col_39, col_40, col_41, col_42, col_43, col_44, col_45, col_46, col_47, col_48, col_49, col_50, col_51, col_52, col_53, col_54, col_55, col_56, col_57 FROM r) GROUP BY ALL)
SELECT g.cuenta_k AS cuenta, g.fecha, CAST(copies AS INTEGER) AS copies, CAST(v.nv AS INTEGER) AS n_versions,
  col_1, col_3, col_9, col_13
FROM g JOIN v ON g.cuenta_k IS NOT DISTINCT FROM v.cuenta_k AND g.fecha = v.fecha WHERE rn = 1
