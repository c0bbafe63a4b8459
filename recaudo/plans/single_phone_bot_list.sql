-- The single-phone voice-bot list: one row per eligible (account, valid phone).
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
), bot AS (SELECT * FROM d WHERE rn = 1)
SELECT row_number() OVER (ORDER BY identificacion NULLS FIRST, cuenta_c NULLS FIRST, phone NULLS FIRST) AS pos,
  marca AS "NOMBRE CAMPANA", identificacion AS "IDENTIFICACION", trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(upper(nombrecompleto), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '[.#$/<>*]', '', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), ' +', ' ', 'g')) AS "NOMBRE COMPLETO",
  '' AS "APELLIDO COMPLETO", phone AS "CELULAR", CASE WHEN pct IS NULL THEN CAST(trunc(bal) AS BIGINT) ELSE CAST(trunc(bal * (100 - pct) * 0.01) AS BIGINT) END AS "MONTO", '' AS "VENCIMIENTO",
  '' AS "PRODUCTO", '' AS "FIJO", '' AS "TELEFONO3", '' AS "DEMOGRAFICOS1", '' AS "DEMORAFICOS2",
  CASE origen WHEN 'BSCS' THEN 'Linea Movil' WHEN 'ASCARD' THEN 'Equipo' WHEN 'RR' THEN 'Hogar' WHEN 'SGA' THEN 'Negocios' ELSE origen END AS "MARCA", fecha_vencimiento AS "FLP", origen AS "Producto_", cuenta_c AS "cuenta",
  descuento AS "DCTO_"
FROM bot
