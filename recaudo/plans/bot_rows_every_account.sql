-- Voice-bot rows of three phones for every eligible account.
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
), el1 AS (SELECT *, replace(cuenta, '-', '') AS cuenta_c FROM el
  WHERE cuenta IS NOT NULL AND len(list_filter([fijo1, fijo2, fijo3, celular1, celular2, celular3, celular4, celular5, celular6, celular7, celular8, celular9, celular10], lambda x: coalesce(((regexp_full_match(trim(x), '[0-9]+') AND TRY_CAST(trim(x) AS BIGINT) BETWEEN 3000000009 AND 3599999999) OR (regexp_full_match(trim(x), '[0-9]+') AND TRY_CAST(trim(x) AS BIGINT) BETWEEN 6010000009 AND 6089999999)), false))) > 0), el2 AS (SELECT * FROM el1),
ph AS (
  SELECT DISTINCT cuenta_c, trim(u.v) AS phone FROM el2, UNNEST([fijo1, fijo2, fijo3, celular1, celular2, celular3, celular4, celular5, celular6, celular7, celular8, celular9, celular10]) u(v) WHERE ((regexp_full_match(trim(u.v), '[0-9]+') AND TRY_CAST(trim(u.v) AS BIGINT) BETWEEN 3000000009 AND 3599999999) OR (regexp_full_match(trim(u.v), '[0-9]+') AND TRY_CAST(trim(u.v) AS BIGINT) BETWEEN 6010000009 AND 6089999999))
), rk AS (SELECT *, row_number() OVER (PARTITION BY cuenta_c ORDER BY phone) AS rn FROM ph WHERE true),
nine AS (
  SELECT cuenta_c, max(CASE WHEN rn = 1 THEN phone END) AS p1, max(CASE WHEN rn = 2 THEN phone END) AS p2, max(CASE WHEN rn = 3 THEN phone END) AS p3, max(CASE WHEN rn = 4 THEN phone END) AS p4, max(CASE WHEN rn = 5 THEN phone END) AS p5, max(CASE WHEN rn = 6 THEN phone END) AS p6, max(CASE WHEN rn = 7 THEN phone END) AS p7, max(CASE WHEN rn = 8 THEN phone END) AS p8, max(CASE WHEN rn = 9 THEN phone END) AS p9
  FROM rk WHERE rn <= 9 GROUP BY cuenta_c
), best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cuenta_c ORDER BY bal DESC NULLS LAST, identificacion ASC NULLS FIRST, cuenta ASC NULLS FIRST, cuenta2 ASC NULLS FIRST, nombrecompleto ASC NULLS FIRST, marca ASC NULLS FIRST, origen ASC NULLS FIRST, Mod_init_cta ASC NULLS FIRST, descuento ASC NULLS FIRST, tipo_pago ASC NULLS FIRST, referencia ASC NULLS FIRST, fecha_asignacion ASC NULLS FIRST, fecha_vencimiento ASC NULLS FIRST, fechapromesa ASC NULLS FIRST, fechagestion_contactodirecto ASC NULLS FIRST, customer_type_id ASC NULLS FIRST, plan ASC NULLS FIRST) AS brn FROM el2) WHERE brn = 1),
ch AS (
  SELECT b.*, n.p1, n.p2, n.p3, n.p4, n.p5, n.p6, n.p7, n.p8, n.p9, u.chunk FROM best b JOIN nine n ON b.cuenta_c IS NOT DISTINCT FROM n.cuenta_c, (VALUES (1), (2), (3)) u(chunk)
), o AS (
  SELECT b_identificacion AS identificacion, CAST(chunk AS INTEGER) AS chunk,
    CASE chunk WHEN 1 THEN p1 WHEN 2 THEN p4 ELSE p7 END AS phone_number,
    CASE chunk WHEN 1 THEN p2 WHEN 2 THEN p5 ELSE p8 END AS phone_number_2,
    CASE chunk WHEN 1 THEN p3 WHEN 2 THEN p6 ELSE p9 END AS phone_number_3,
    trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(upper(nombrecompleto), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '[.#$/<>*]', '', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), ' +', ' ', 'g')) AS full_name, CASE WHEN pct IS NULL THEN CAST(trunc(bal) AS BIGINT) ELSE CAST(trunc(bal * (100 - pct) * 0.01) AS BIGINT) END AS saldo, fecha_vencimiento AS fecha_pago,
    b_cuenta_c AS CUENTA, CASE origen WHEN 'BSCS' THEN 'Linea Movil' WHEN 'ASCARD' THEN 'Equipo' WHEN 'RR' THEN 'Hogar' WHEN 'SGA' THEN 'Negocios' ELSE origen END AS PRODUCTO, marca AS Edad_Mora, descuento AS DCTO
  FROM (SELECT *, identificacion AS b_identificacion, cuenta_c AS b_cuenta_c FROM ch)
)
SELECT row_number() OVER (ORDER BY identificacion ASC NULLS FIRST, phone_number ASC NULLS FIRST, phone_number_2 ASC NULLS FIRST, phone_number_3 ASC NULLS FIRST, CUENTA ASC NULLS FIRST) AS pos, * FROM o WHERE phone_number IS NOT NULL
