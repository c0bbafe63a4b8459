-- Distinct accounts and contact rows per channel (SMS, EMAIL, IVR, BOT) on the stage x source grid.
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
), sms AS (SELECT * FROM d WHERE rn = 1), v_e AS (
  SELECT replace(cuenta, '-', '') AS Cuenta_Next, identificacion AS i_, cuenta2 AS c_, fecha_asignacion AS f_,
    marca AS Edad_Mora, origen AS CRM, CASE WHEN pct IS NULL THEN CAST(trunc(bal) AS BIGINT) ELSE CAST(trunc(bal * (100 - pct) * 0.01) AS BIGINT) END AS Saldo_Asignado, customer_type_id AS Segmento,
    trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(upper(nombrecompleto), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '[.#$/<>*]', '', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), ' +', ' ', 'g')) AS Nombre_Completo, ref AS r_, min AS m_, descuento AS DCTO,
    CAST(trunc(bal) AS BIGINT) AS d_, fecha_vencimiento AS FLP, CASE origen WHEN 'BSCS' THEN 'Postpago' WHEN 'ASCARD' THEN 'Equipo' WHEN 'RR' THEN 'Hogar' WHEN 'SGA' THEN 'Negocios' ELSE origen END AS PRODUCTO,
    plan, fechapromesa, tipo_pago AS t_, trim(lower(email1)) AS Dato_Contacto
  FROM el
), v_e2 AS (
  SELECT *, '$ ' || format('{:,}', Saldo_Asignado) AS Form_Moneda, CASE WHEN Saldo_Asignado IS NULL THEN NULL WHEN Saldo_Asignado <= 20000 THEN '1 Menos a 20 mil' WHEN Saldo_Asignado <= 50000 THEN '2 Entre 20 a 50 mil' WHEN Saldo_Asignado <= 100000 THEN '3 Entre 50 a 100 mil' WHEN Saldo_Asignado <= 150000 THEN '4 Entre 100 a 150 mil' WHEN Saldo_Asignado <= 200000 THEN '5 Entre 150 mil a 200 mil' WHEN Saldo_Asignado <= 300000 THEN '6 Entre 200 mil a 300 mil' WHEN Saldo_Asignado <= 500000 THEN '7 Entre 300 mil a 500 mil' WHEN Saldo_Asignado <= 1000000 THEN '8 Entre 500 mil a 1 Millón' WHEN Saldo_Asignado <= 2000000 THEN '9 Entre 1 a 2 millones' ELSE '9.1 Mayor a 2 millones' END AS Rango,
    CASE WHEN length(Dato_Contacto) - length(replace(Dato_Contacto, '@', '')) = 1 THEN 'EMAIL' ELSE 'DELIMITAR' END AS Canal
  FROM v_e WHERE NOT (Dato_Contacto IS NULL OR NOT contains(Dato_Contacto, '@') OR contains(Dato_Contacto, 'sin segmento') OR contains(Dato_Contacto, 'notiene') OR contains(Dato_Contacto, 'nousa') OR contains(Dato_Contacto, 'nobrinda') OR contains(Dato_Contacto, '000@00.com.co') OR contains(Dato_Contacto, 'nolorecuerda') OR contains(Dato_Contacto, 'notengo') OR contains(Dato_Contacto, 'noposee') OR contains(Dato_Contacto, 'nosirve') OR contains(Dato_Contacto, 'notien') OR contains(Dato_Contacto, 'noutili') OR contains(Dato_Contacto, 'nomanej') OR contains(Dato_Contacto, 'nolegust') OR contains(Dato_Contacto, 'nohay') OR contains(Dato_Contacto, 'nocorreo') OR contains(Dato_Contacto, 'noindic') OR contains(Dato_Contacto, '@gamil') OR contains(Dato_Contacto, 'pendienteconfirmar') OR contains(Dato_Contacto, 'sincorreo') OR contains(Dato_Contacto, 'pendienteporcrearclaro') OR contains(Dato_Contacto, 'correo.claro') OR contains(Dato_Contacto, 'crearclaro'))
), em AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Cuenta_Next, Dato_Contacto ORDER BY d_ DESC,
    i_ ASC NULLS FIRST, c_ ASC NULLS FIRST, f_ ASC NULLS FIRST, Edad_Mora ASC NULLS FIRST, CRM ASC NULLS FIRST, Saldo_Asignado ASC NULLS FIRST, Segmento ASC NULLS FIRST, Form_Moneda ASC NULLS FIRST, Nombre_Completo ASC NULLS FIRST, Rango ASC NULLS FIRST, r_ ASC NULLS FIRST, m_ ASC NULLS FIRST, DCTO ASC NULLS FIRST, FLP ASC NULLS FIRST, PRODUCTO ASC NULLS FIRST, plan ASC NULLS FIRST, fechapromesa ASC NULLS FIRST, t_ ASC NULLS FIRST, Canal ASC NULLS FIRST) AS ern
  FROM v_e2) WHERE ern = 1
), ivr_all AS (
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
  SELECT identificacion AS vlc, cuenta AS sid, origen AS title, marca AS fname, fecha_vencimiento AS lname,
    fecha_asignacion AS fa, coalesce(fechagestion_contactodirecto, '0') AS fc, CASE WHEN pct IS NULL THEN CAST(trunc(bal) AS BIGINT) ELSE CAST(trunc(bal * (100 - pct) * 0.01) AS BIGINT) END AS monto,
    descuento AS dcto, CAST(trunc(bal) AS BIGINT) AS d_, [celular1, celular2, celular3, celular4, celular5, celular6, celular7, celular8, celular9, celular10, fijo1, fijo2, fijo3, min] AS ph
  FROM el
), c AS (SELECT v.*, trim(u.x) AS phone FROM v, UNNEST(ph) u(x) WHERE ((regexp_full_match(trim(u.x), '[0-9]+') AND TRY_CAST(trim(u.x) AS BIGINT) BETWEEN 3000000009 AND 3599999999) OR (regexp_full_match(trim(u.x), '[0-9]+') AND TRY_CAST(trim(u.x) AS BIGINT) BETWEEN 6010000009 AND 6089999999))),
d AS (
  SELECT *, row_number() OVER (PARTITION BY phone ORDER BY d_ DESC, sid ASC NULLS FIRST, vlc ASC NULLS FIRST, title ASC NULLS FIRST, fname ASC NULLS FIRST, lname ASC NULLS FIRST, fa ASC NULLS FIRST, fc ASC NULLS FIRST, monto ASC NULLS FIRST, dcto ASC NULLS FIRST) AS rn
  FROM c
), ivr AS (SELECT * FROM d WHERE rn = 1) SELECT replace(sid, '-', '') AS account, fname AS stage, title AS source FROM ivr
), bot_all AS (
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
), el2 AS (SELECT *, replace(cuenta, '-', '') AS cuenta_c FROM el),
c AS (SELECT el2.*, trim(u.x) AS phone FROM el2, UNNEST([fijo1, fijo2, fijo3, celular1, celular2, celular3, celular4, celular5, celular6, celular7, celular8, celular9, celular10]) u(x) WHERE ((regexp_full_match(trim(u.x), '[0-9]+') AND TRY_CAST(trim(u.x) AS BIGINT) BETWEEN 3000000009 AND 3599999999) OR (regexp_full_match(trim(u.x), '[0-9]+') AND TRY_CAST(trim(u.x) AS BIGINT) BETWEEN 6010000009 AND 6089999999))),
d AS (
  SELECT *, row_number() OVER (PARTITION BY cuenta_c, phone ORDER BY CAST(trunc(bal) AS BIGINT) DESC, identificacion ASC NULLS FIRST, cuenta ASC NULLS FIRST, cuenta2 ASC NULLS FIRST, nombrecompleto ASC NULLS FIRST, marca ASC NULLS FIRST, origen ASC NULLS FIRST, Mod_init_cta ASC NULLS FIRST, descuento ASC NULLS FIRST, tipo_pago ASC NULLS FIRST, referencia ASC NULLS FIRST, fecha_asignacion ASC NULLS FIRST, fecha_vencimiento ASC NULLS FIRST, fechapromesa ASC NULLS FIRST, fechagestion_contactodirecto ASC NULLS FIRST, customer_type_id ASC NULLS FIRST, plan ASC NULLS FIRST) AS rn
  FROM c
), bot AS (SELECT * FROM d WHERE rn = 1) SELECT cuenta_c AS account, marca AS stage, origen AS source FROM bot
), rows_ AS (
  SELECT 'SMS' AS channel, Cuenta_Next AS account, Edad_Mora AS stage, CRM AS source FROM sms
  UNION ALL SELECT 'EMAIL', Cuenta_Next, Edad_Mora, CRM FROM em
  UNION ALL SELECT 'IVR', account, stage, source FROM ivr_all
  UNION ALL SELECT 'BOT', account, stage, source FROM bot_all
), grid AS (
  SELECT s.stage, o.source FROM
    (VALUES ('0'), ('30'), ('60'), ('90'), ('120'), ('150'), ('180'), ('210'), ('prechurn'), ('potencial'), ('castigo')) s(stage),
    (VALUES ('ASCARD'), ('BSCS'), ('RR'), ('SGA')) o(source)
), ch AS (SELECT * FROM (VALUES ('SMS'), ('EMAIL'), ('IVR'), ('BOT')) t(channel))
SELECT ch.channel, g.stage, g.source, count(DISTINCT r.account) AS accounts, count(r.channel) AS contacts
FROM ch CROSS JOIN grid g LEFT JOIN rows_ r ON r.channel = ch.channel AND r.stage = g.stage AND r.source = g.source
GROUP BY ALL
