-- Feed records with a pushed tail split back into columns 17..56, and whether they are accepted.
WITH r0 AS (
  SELECT *, coalesce(contains(col_17, ';') AND col_18 IS NULL, false) AS shifted, string_split(col_17, ';') AS parts
  FROM assignment
), r AS (
  SELECT col_1, col_2, col_3, col_4, col_5, col_6, col_7, col_8, col_9, col_10, col_11, col_12, col_13, col_14, col_15, col_16, CASE WHEN shifted THEN parts[1] ELSE col_17 END AS col_17, CASE WHEN shifted THEN parts[2] ELSE col_18 END AS col_18, CASE WHEN shifted THEN parts[3] ELSE col_19 END AS col_19, CASE WHEN shifted THEN parts[4] ELSE col_20 END AS col_20, CASE WHEN shifted THEN parts[5] ELSE col_21 END AS col_21, CASE WHEN shifted THEN parts[6] ELSE col_22 END AS col_22, CASE WHEN shifted THEN parts[7] ELSE col_23 END AS col_23, CASE WHEN shifted THEN parts[8] ELSE col_24 END AS col_24, CASE WHEN shifted THEN parts[9] ELSE col_25 END AS col_25, CASE WHEN shifted THEN parts[10] ELSE col_26 END AS col_26, CASE WHEN shifted THEN parts[11] ELSE col_27 END AS col_27, CASE WHEN shifted THEN parts[12] ELSE col_28 END AS col_28, CASE WHEN shifted THEN parts[13] ELSE col_29 END AS col_29, CASE WHEN shifted THEN parts[14] ELSE col_30 END AS col_30, CASE WHEN shifted THEN parts[15] ELSE col_31 END AS col_31, CASE WHEN shifted THEN parts[16] ELSE col_32 END AS col_32, CASE WHEN shifted THEN parts[17] ELSE col_33 END AS col_33, CASE WHEN shifted THEN parts[18] ELSE col_34 END AS col_34, CASE WHEN shifted THEN parts[19] ELSE col_35 END AS col_35, CASE WHEN shifted THEN parts[20] ELSE col_36 END AS col_36, CASE WHEN shifted THEN parts[21] ELSE col_37 END AS col_37, CASE WHEN shifted THEN parts[22] ELSE col_38 END AS col_38, CASE WHEN shifted THEN parts[23] ELSE col_39 END AS col_39, CASE WHEN shifted THEN parts[24] ELSE col_40 END AS col_40, CASE WHEN shifted THEN parts[25] ELSE col_41 END AS col_41, CASE WHEN shifted THEN parts[26] ELSE col_42 END AS col_42, CASE WHEN shifted THEN parts[27] ELSE col_43 END AS col_43, CASE WHEN shifted THEN parts[28] ELSE col_44 END AS col_44, CASE WHEN shifted THEN parts[29] ELSE col_45 END AS col_45, CASE WHEN shifted THEN parts[30] ELSE col_46 END AS col_46, CASE WHEN shifted THEN parts[31] ELSE col_47 END AS col_47, CASE WHEN shifted THEN parts[32] ELSE col_48 END AS col_48, CASE WHEN shifted THEN parts[33] ELSE col_49 END AS col_49, CASE WHEN shifted THEN parts[34] ELSE col_50 END AS col_50, CASE WHEN shifted THEN parts[35] ELSE col_51 END AS col_51, CASE WHEN shifted THEN parts[36] ELSE col_52 END AS col_52, CASE WHEN shifted THEN parts[37] ELSE col_53 END AS col_53, CASE WHEN shifted THEN parts[38] ELSE col_54 END AS col_54, CASE WHEN shifted THEN parts[39] ELSE col_55 END AS col_55, CASE WHEN shifted THEN parts[40] ELSE col_56 END AS col_56 FROM r0
), rr AS (
  SELECT *, coalesce(col_21 IN ('ACTIVADA', 'DESACTIVADA'), false) AS accepted FROM r
)
SELECT * FROM rr
