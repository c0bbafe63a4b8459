-- Distinct SMS-list accounts per stage x source cell (zero-filled) plus the overall total.
WITH e AS (
  SELECT *, TRY_CAST(trim(Mod_init_cta) AS DECIMAL(24,6)) AS bal, CASE WHEN TRY_CAST(trim(replace(trim(descuento), '%', '')) AS DECIMAL(24,6)) > 0 AND TRY_CAST(trim(replace(trim(descuento), '%', '')) AS DECIMAL(24,6)) <= 100 THEN TRY_CAST(trim(replace(trim(descuento), '%', '')) AS DECIMAL(24,6)) END AS pct,
    CASE WHEN origen = 'RR' THEN cuenta ELSE referencia END AS ref
  FROM portfolio
  WHERE (tipo_pago IS NULL OR tipo_pago IN ('', 'Pago Parcial'))
    AND marca IN ('0', '30', '60', '90', '120', '150', '180', '210', 'prechurn', 'potencial', 'castigo')
    AND origen IN ('ASCARD', 'BSCS', 'RR', 'SGA')
), el AS (
  SELECT * FROM e WHERE ref IS NOT NULL AND ref <> '' AND bal IS NOT NULL
    AND CAST(trunc(bal) AS BIGINT) BETWEEN 1 AND 999999999
), v AS (
  SELECT celular1, celular2, celular3, celular4, celular5, celular6, celular7, celular8, celular9, celular10, replace(cuenta, '-', '') AS Cuenta_Next, identificacion AS i_, cuenta2 AS c_, fecha_asignacion AS f_,
    marca AS Edad_Mora, origen AS CRM, CASE WHEN pct IS NULL THEN CAST(trunc(bal) AS BIGINT) ELSE CAST(trunc(bal * (100 - pct) * 0.01) AS BIGINT) END AS Saldo_Asignado, customer_type_id AS Segmento,
    trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(upper(nombrecompleto), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '[.#$/<>*]', '', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), ' +', ' ', 'g')) AS Nombre_Completo, ref AS r_, min AS m_, descuento AS DCTO,
    CAST(trunc(bal) AS BIGINT) AS d_, fecha_vencimiento AS FLP, CASE origen WHEN 'BSCS' THEN 'Postpago' WHEN 'ASCARD' THEN 'Equipo' WHEN 'RR' THEN 'Hogar' WHEN 'SGA' THEN 'Negocios' ELSE origen END AS PRODUCTO,
    plan, fechapromesa, tipo_pago AS t_
  FROM el
), v2 AS (
  SELECT *, '$ ' || format('{:,}', Saldo_Asignado) AS Form_Moneda, CASE WHEN Saldo_Asignado IS NULL THEN NULL WHEN Saldo_Asignado <= 20000 THEN '1 Menos a 20 mil' WHEN Saldo_Asignado <= 50000 THEN '2 Entre 20 a 50 mil' WHEN Saldo_Asignado <= 100000 THEN '3 Entre 50 a 100 mil' WHEN Saldo_Asignado <= 150000 THEN '4 Entre 100 a 150 mil' WHEN Saldo_Asignado <= 200000 THEN '5 Entre 150 mil a 200 mil' WHEN Saldo_Asignado <= 300000 THEN '6 Entre 200 mil a 300 mil' WHEN Saldo_Asignado <= 500000 THEN '7 Entre 300 mil a 500 mil' WHEN Saldo_Asignado <= 1000000 THEN '8 Entre 500 mil a 1 Millón' WHEN Saldo_Asignado <= 2000000 THEN '9 Entre 1 a 2 millones' ELSE '9.1 Mayor a 2 millones' END AS Rango FROM v
), c AS (
  SELECT v2.*, trim(s.val) AS Dato_Contacto
  FROM v2, UNNEST([celular1, celular2, celular3, celular4, celular5, celular6, celular7, celular8, celular9, celular10]) AS s(val)
  WHERE (regexp_full_match(trim(s.val), '[0-9]+') AND TRY_CAST(trim(s.val) AS BIGINT) BETWEEN 3000000009 AND 3599999999)
), d AS (
  SELECT *, row_number() OVER (PARTITION BY Cuenta_Next, Dato_Contacto ORDER BY d_ DESC,
    i_ ASC NULLS FIRST, c_ ASC NULLS FIRST, f_ ASC NULLS FIRST, Edad_Mora ASC NULLS FIRST, CRM ASC NULLS FIRST, Saldo_Asignado ASC NULLS FIRST, Segmento ASC NULLS FIRST, Form_Moneda ASC NULLS FIRST, Nombre_Completo ASC NULLS FIRST, Rango ASC NULLS FIRST, r_ ASC NULLS FIRST, m_ ASC NULLS FIRST, DCTO ASC NULLS FIRST, FLP ASC NULLS FIRST, PRODUCTO ASC NULLS FIRST, plan ASC NULLS FIRST, fechapromesa ASC NULLS FIRST, t_ ASC NULLS FIRST) AS rn
  FROM c
), sms AS (SELECT * FROM d WHERE rn = 1), grid AS (
  SELECT s.stage, o.source FROM
    (VALUES ('0'), ('30'), ('60'), ('90'), ('120'), ('150'), ('180'), ('210'), ('prechurn'), ('potencial'), ('castigo')) s(stage),
    (VALUES ('ASCARD'), ('BSCS'), ('RR'), ('SGA')) o(source)
)
SELECT g.stage, g.source, CAST(count(DISTINCT s.Cuenta_Next) AS BIGINT) AS accounts
FROM grid g LEFT JOIN sms s ON s.Edad_Mora = g.stage AND s.CRM = g.source
GROUP BY g.stage, g.source
UNION ALL
SELECT 'Total', 'Total', count(DISTINCT Cuenta_Next) FROM sms
