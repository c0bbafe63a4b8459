-- The automated-call list: one row per valid phone, best account by balance, in dialer order.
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
), ivr AS (SELECT * FROM d WHERE rn = 1)
SELECT row_number() OVER (ORDER BY fc DESC NULLS LAST, fname DESC NULLS LAST, phone DESC NULLS LAST,
    title DESC NULLS LAST, monto DESC NULLS LAST) AS pos,
  vlc AS "VENDOR LEAD CODE", sid AS "SOURCE ID", phone AS "PHONE NUMBER", title AS "TITLE", fname AS "FIRST NAME",
  '' AS "**", lname AS "LAST NAME", fa AS "FECHA_ASIGNACION", fc AS "FECHA_CONTACTO", monto AS "MONTO_INICIAL",
  dcto AS "DESCUENTO"
FROM ivr
