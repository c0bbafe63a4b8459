-- The packed active-lines list of each feed row and its first five pieces.
WITH a AS (
  SELECT col_1, col_2,
    CASE WHEN col_52 IS NULL AND col_53 IS NULL AND col_54 IS NULL AND col_55 IS NULL AND col_56 IS NULL THEN NULL
         ELSE concat_ws(',', col_52, col_53, col_54, col_55, col_56) END AS packed
  FROM assignment
), b AS (SELECT *, string_split(packed, ',') AS p FROM a)
SELECT col_1, col_2, packed, trim(p[1]) AS line1, trim(p[2]) AS line2, trim(p[3]) AS line3, trim(p[4]) AS line4,
  trim(p[5]) AS line5
FROM b
