-- Stage and monthly refined stage of every feed and snapshot row.
WITH a AS (
  SELECT 'assignment' AS "table", col_1, col_2, col_3, CAST(NULL AS VARCHAR) AS col_57, col_12, CASE
    WHEN col_5 = 'Y' AND col_3 = 'BSCS' THEN 'Potencial'
    WHEN col_5 = 'Y' AND col_3 IN ('RR', 'SGA') THEN 'Churn'
    WHEN col_5 = 'Y' AND col_3 = 'ASCARD' THEN 'Provision'
    WHEN col_6 = 'Y' AND col_3 = 'BSCS' THEN 'Prepotencial'
    WHEN col_6 = 'Y' AND col_3 IN ('RR', 'SGA') THEN 'Prechurn'
    WHEN col_6 = 'Y' AND col_3 = 'ASCARD' THEN 'Preprovision'
    WHEN col_7 = 'Y' THEN 'Castigo'
    WHEN col_5 = 'N' AND col_6 = 'N' AND col_7 = 'N' AND col_43 = 'Y' THEN 'Potencial a Castigar'
    ELSE col_13 END AS stage FROM assignment
  UNION ALL
  SELECT 'snapshots', col_1, col_2, col_3, col_57, col_12, CASE
    WHEN col_5 = 'Y' AND col_3 = 'BSCS' THEN 'Potencial'
    WHEN col_5 = 'Y' AND col_3 IN ('RR', 'SGA') THEN 'Churn'
    WHEN col_5 = 'Y' AND col_3 = 'ASCARD' THEN 'Provision'
    WHEN col_6 = 'Y' AND col_3 = 'BSCS' THEN 'Prepotencial'
    WHEN col_6 = 'Y' AND col_3 IN ('RR', 'SGA') THEN 'Prechurn'
    WHEN col_6 = 'Y' AND col_3 = 'ASCARD' THEN 'Preprovision'
    WHEN col_7 = 'Y' THEN 'Castigo'
    WHEN col_5 = 'N' AND col_6 = 'N' AND col_7 = 'N' AND col_43 = 'Y' THEN 'Potencial a Castigar'
    ELSE col_13 END FROM snapshots
)
SELECT "table", col_1, col_2, col_3, col_57, stage, CASE WHEN stage IN ('120', '150', '180') THEN '120 - 180'
    WHEN stage = 'Prepotencial' AND col_3 = 'BSCS'
      AND col_12 IN ('PrePotencial Convergente Masivo_2', 'PrePotencial Convergente Pyme_2') THEN 'Prepotencial Especial'
    ELSE stage END AS refined FROM a
