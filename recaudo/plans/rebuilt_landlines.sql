-- Short landlines of the feed rebuilt to ten digits with the place's area code.
WITH s AS (
  SELECT replace(replace(regexp_replace(upper(col_1), '[A-Z*]', '', 'g'), '.', ''), '-', '') AS identificacion,
    replace(replace(regexp_replace(col_2, '[A-Z*]', '', 'g'), '.', ''), '-', '') AS cuenta, col_22,
    regexp_replace(u.v, '[A-Z*]', '', 'g') AS value
  FROM assignment, UNNEST([col_47, col_48, col_49, col_50, col_52, col_53, col_54, col_55, col_56, col_28]) u(v)
), f0 AS (
  SELECT identificacion, cuenta, replace(value, ' ', '') AS v,
    CASE WHEN col_22 IS NULL OR split_part(col_22, '/', 1) = '' THEN 'BOGOTA' ELSE split_part(col_22, '/', 1) END AS place
  FROM s
), f1 AS (SELECT identificacion, cuenta, v, CASE place WHEN 'BOGOTA' THEN '1' WHEN 'CAUCA' THEN '2' WHEN 'NARIÑO' THEN '2' WHEN 'VALLE' THEN '2' WHEN 'ANTIOQUIA' THEN '4' WHEN 'CORDOBA' THEN '4' WHEN 'CHOCO' THEN '4' WHEN 'MEDELLÍN' THEN '4' WHEN 'MEDELLIN' THEN '4' WHEN 'ATLANTICO' THEN '5' WHEN 'BOLIVAR' THEN '5' WHEN 'CESAR' THEN '5' WHEN 'LA GUAJIRA' THEN '5' WHEN 'MAGDALENA' THEN '5' WHEN 'SUCRE' THEN '5' WHEN 'CALDAS' THEN '6' WHEN 'QUINDIO' THEN '6' WHEN 'RISARALDA' THEN '6' WHEN 'ARAUCA' THEN '7' WHEN 'NORTE DE SANTANDER' THEN '7' WHEN 'SANTANDER' THEN '7' WHEN 'AMAZONAS' THEN '8' WHEN 'BOYACA' THEN '8' WHEN 'CASANARE' THEN '8' WHEN 'CAQUETA' THEN '8' WHEN 'GUAVIARE' THEN '8' WHEN 'GUAINIA' THEN '8' WHEN 'HUILA' THEN '8' WHEN 'META' THEN '8' WHEN 'TOLIMA' THEN '8' WHEN 'PUTUMAYO' THEN '8' WHEN 'SAN ANDRES' THEN '8' WHEN 'VAUPES' THEN '8' WHEN 'VICHADA' THEN '8' END AS code FROM f0), f AS (
  SELECT identificacion, cuenta,
    CASE WHEN length(v) = 7 THEN '60' || code || v WHEN length(v) = 8 THEN '60' || v END AS dato
  FROM f1 WHERE regexp_full_match(v, '[0-9]+') AND NOT ((regexp_full_match(v, '[0-9]+') AND TRY_CAST(v AS BIGINT) BETWEEN 3000000000 AND 3599999999) OR (regexp_full_match(v, '[0-9]+') AND TRY_CAST(v AS BIGINT) BETWEEN 6010000000 AND 6089999999)) AND code IS NOT NULL
)
SELECT min(identificacion) AS identificacion, cuenta, 'BOGOTA' AS ciudad, 'BOGOTA' AS depto, dato, 'telefono' AS tipodato
FROM f WHERE dato IS NOT NULL GROUP BY cuenta, dato
