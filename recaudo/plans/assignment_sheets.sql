-- The classified feed with its upload sheet; rows with a NULL stage are in no sheet.
WITH a AS (
  SELECT *, CASE
    WHEN col_5 = 'Y' AND col_3 = 'BSCS' THEN 'Potencial'
    WHEN col_5 = 'Y' AND col_3 IN ('RR', 'SGA') THEN 'Churn'
    WHEN col_5 = 'Y' AND col_3 = 'ASCARD' THEN 'Provision'
    WHEN col_6 = 'Y' AND col_3 = 'BSCS' THEN 'Prepotencial'
    WHEN col_6 = 'Y' AND col_3 IN ('RR', 'SGA') THEN 'Prechurn'
    WHEN col_6 = 'Y' AND col_3 = 'ASCARD' THEN 'Preprovision'
    WHEN col_7 = 'Y' THEN 'Castigo'
    WHEN col_5 = 'N' AND col_6 = 'N' AND col_7 = 'N' AND col_43 = 'Y' THEN 'Potencial a Castigar'
    ELSE col_13 END AS stage, TRY_CAST(trim(col_9) AS DECIMAL(24,6)) AS bal FROM assignment
), b AS (
  SELECT CASE WHEN stage = 'Castigo' THEN CASE WHEN col_3 = 'ASCARD' THEN 'Castigo_ASCARD' ELSE 'Castigo_multiorigen' END
              WHEN stage IS NOT NULL THEN 'different' END AS sheet,
    col_1, col_2, col_3, col_4, col_5, col_6, col_7, col_8, col_9, col_10, col_11, col_12, col_13, col_14, col_15, col_16, col_17, col_18, col_19, col_20, col_21, col_22, col_23, col_24, col_25, col_26, col_27, col_28, col_29, col_30, col_31, col_32, col_33, col_34, col_35, col_36, col_37, col_38, col_39, col_40, col_41, col_42, col_43, col_44, col_45, col_46, col_47, col_48, col_49, col_50, col_51,
    CASE WHEN col_52 IS NULL AND col_53 IS NULL AND col_54 IS NULL AND col_55 IS NULL AND col_56 IS NULL THEN NULL
         ELSE concat_ws(',', col_52, col_53, col_54, col_55, col_56) END AS n52,
    stage AS n53, replace(replace(col_2, '.', ''), '-', '') AS n54,
    format('{:,}', CAST(trunc(bal) AS BIGINT)) AS n55,
    CASE WHEN TRY_CAST(trim(col_42) AS BIGINT) % 2 = 0 THEN 'Personas' ELSE 'Negocios' END AS n56,
    CASE WHEN bal IS NULL THEN NULL WHEN bal <= 20000 THEN '1 Menos a 20 mil' WHEN bal <= 50000 THEN '2 Entre 20 a 50 mil' WHEN bal <= 100000 THEN '3 Entre 50 a 100 mil' WHEN bal <= 150000 THEN '4 Entre 100 a 150 mil' WHEN bal <= 200000 THEN '5 Entre 150 mil a 200 mil' WHEN bal <= 300000 THEN '6 Entre 200 mil a 300 mil' WHEN bal <= 500000 THEN '7 Entre 300 mil a 500 mil' WHEN bal <= 1000000 THEN '8 Entre 500 mil a 1 Millón' WHEN bal <= 2000000 THEN '9 Entre 1 a 2 millones' ELSE '9.1 Mayor a 2 millones' END AS n57
  FROM a
)
SELECT sheet, col_1, col_2, col_3, col_4, col_5, col_6, col_7, col_8, col_9, col_10, col_11, col_12, col_13, col_14, col_15, col_16, col_17, col_18, col_19, col_20, col_21, col_22, col_23, col_24, col_25, col_26, col_27, col_28, col_29, col_30, col_31, col_32, col_33, col_34, col_35, col_36, col_37, col_38, col_39, col_40, col_41, col_42, col_43, col_44, col_45, col_46, col_47, col_48, col_49, col_50, col_51, n52 AS col_52, n53 AS col_53, n54 AS col_54, n55 AS col_55, n56 AS col_56, n57 AS col_57
FROM b WHERE sheet IS NOT NULL
