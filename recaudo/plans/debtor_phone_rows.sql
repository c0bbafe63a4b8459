-- Each eligible account of a debtor with the debtor's six lowest valid phones.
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
ph AS (
  SELECT DISTINCT identificacion, trim(u.v) AS phone FROM el2, UNNEST([fijo1, fijo2, fijo3, celular1, celular2, celular3, celular4, celular5, celular6, celular7, celular8, celular9, celular10]) u(v) WHERE ((regexp_full_match(trim(u.v), '[0-9]+') AND TRY_CAST(trim(u.v) AS BIGINT) BETWEEN 3000000009 AND 3599999999) OR (regexp_full_match(trim(u.v), '[0-9]+') AND TRY_CAST(trim(u.v) AS BIGINT) BETWEEN 6010000009 AND 6089999999))
), rk AS (SELECT *, row_number() OVER (PARTITION BY identificacion ORDER BY phone) AS rn FROM ph WHERE true),
six AS (
  SELECT identificacion, max(CASE WHEN rn = 1 THEN phone END) AS phone1, max(CASE WHEN rn = 2 THEN phone END) AS phone2, max(CASE WHEN rn = 3 THEN phone END) AS phone3, max(CASE WHEN rn = 4 THEN phone END) AS phone4, max(CASE WHEN rn = 5 THEN phone END) AS phone5, max(CASE WHEN rn = 6 THEN phone END) AS phone6
  FROM rk WHERE rn <= 6 GROUP BY identificacion
), best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY identificacion, cuenta_c ORDER BY bal DESC NULLS LAST, cuenta ASC NULLS FIRST, cuenta2 ASC NULLS FIRST, nombrecompleto ASC NULLS FIRST, marca ASC NULLS FIRST, origen ASC NULLS FIRST, Mod_init_cta ASC NULLS FIRST, descuento ASC NULLS FIRST, tipo_pago ASC NULLS FIRST, referencia ASC NULLS FIRST, fecha_asignacion ASC NULLS FIRST, fecha_vencimiento ASC NULLS FIRST, fechapromesa ASC NULLS FIRST, fechagestion_contactodirecto ASC NULLS FIRST, customer_type_id ASC NULLS FIRST, plan ASC NULLS FIRST) AS brn FROM el2) WHERE brn = 1)
SELECT b.identificacion, b.cuenta_c AS cuenta, phone1, phone2, phone3, phone4, phone5, phone6, b.origen, b.marca,
  CASE WHEN b.pct IS NULL THEN CAST(trunc(b.bal) AS BIGINT) ELSE CAST(trunc(b.bal * (100 - b.pct) * 0.01) AS BIGINT) END AS saldo
FROM best b JOIN six s ON b.identificacion = s.identificacion
