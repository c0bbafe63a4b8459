-- The type of every column of six tables, from the kinds of all its values.
WITH cells AS (
  SELECT 'pay_fo' AS tabla, columna, v FROM pay_fo UNPIVOT INCLUDE NULLS (v FOR columna IN (COLUMNS(*)))
  UNION ALL BY NAME
  SELECT 'pay_rr' AS tabla, columna, v FROM pay_rr UNPIVOT INCLUDE NULLS (v FOR columna IN (COLUMNS(*)))
  UNION ALL BY NAME
  SELECT 'pay_pyr' AS tabla, columna, v FROM pay_pyr UNPIVOT INCLUDE NULLS (v FOR columna IN (COLUMNS(*)))
  UNION ALL BY NAME
  SELECT 'pay_pyr_asc' AS tabla, columna, v FROM pay_pyr_asc UNPIVOT INCLUDE NULLS (v FOR columna IN (COLUMNS(*)))
  UNION ALL BY NAME
  SELECT 'portfolio' AS tabla, columna, v FROM portfolio UNPIVOT INCLUDE NULLS (v FOR columna IN (COLUMNS(*)))
  UNION ALL BY NAME
  SELECT 'portfolio_history' AS tabla, columna, v FROM portfolio_history UNPIVOT INCLUDE NULLS (v FOR columna IN (COLUMNS(*)))
), kinds AS (
  SELECT tabla, columna, CASE
    WHEN v IS NULL OR v = '' THEN 'vacios'
    WHEN regexp_full_match(v, '-?(0|[1-9][0-9]{0,17})') THEN 'enteros'
    WHEN regexp_full_match(v, '-?(0|[1-9][0-9]*)([.][0-9]+)?') THEN 'decimales'
    WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL THEN 'fechas'
    WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND TRY_CAST(left(v, 10) AS DATE) IS NOT NULL THEN 'fechas_hora'
    ELSE 'textos' END AS kind
  FROM cells
), counts AS (
  SELECT tabla, columna, count(*) FILTER (kind = 'vacios') AS vacios, count(*) FILTER (kind = 'enteros') AS enteros,
    count(*) FILTER (kind = 'decimales') AS decimales, count(*) FILTER (kind = 'fechas') AS fechas,
    count(*) FILTER (kind = 'fechas_hora') AS fechas_hora, count(*) FILTER (kind = 'textos') AS textos, count(*) AS n
  FROM kinds GROUP BY tabla, columna
)
SELECT tabla, columna, CASE
    WHEN vacios = n THEN 'string' WHEN vacios + enteros = n THEN 'bigint' WHEN vacios + enteros + decimales = n THEN 'decimal'
    WHEN vacios + fechas = n THEN 'date' WHEN vacios + fechas_hora = n THEN 'timestamp' ELSE 'string' END AS tipo,
  vacios, enteros, decimales, fechas, fechas_hora, textos
FROM counts
