-- One row per account and valid line of the feed's line slots.
WITH s AS (
  SELECT replace(replace(regexp_replace(upper(col_1), '[A-Z*]', '', 'g'), '.', ''), '-', '') AS identificacion,
    replace(replace(regexp_replace(col_2, '[A-Z*]', '', 'g'), '.', ''), '-', '') AS cuenta, col_22,
    regexp_replace(u.v, '[A-Z*]', '', 'g') AS value
  FROM assignment, UNNEST([col_47, col_48, col_49, col_50, col_52, col_53, col_54, col_55, col_56, col_28]) u(v)
), v AS (SELECT identificacion, cuenta, value AS dato FROM s WHERE ((regexp_full_match(value, '[0-9]+') AND TRY_CAST(value AS BIGINT) BETWEEN 3000000000 AND 3599999999) OR (regexp_full_match(value, '[0-9]+') AND TRY_CAST(value AS BIGINT) BETWEEN 6010000000 AND 6089999999)))
SELECT min(identificacion) AS identificacion, cuenta, 'BOGOTA' AS ciudad, 'BOGOTA' AS depto, dato, 'telefono' AS tipodato
FROM v GROUP BY cuenta, dato
