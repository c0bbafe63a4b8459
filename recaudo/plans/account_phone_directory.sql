-- Per account with a valid phone: 13 phone slots, discounted balance and reachability profile.
WITH r AS (
  SELECT replace(cuenta, '-', '') AS cuenta_c, identificacion, cuenta2, marca, origen, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(upper(nombrecompleto), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '[.#$/<>*]', '', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), ' +', ' ', 'g')) AS nom,
    referencia, descuento, TRY_CAST(trim(Mod_init_cta) AS DECIMAL(24,6)) AS bal, CASE WHEN TRY_CAST(trim(replace(trim(descuento), '%', '')) AS DECIMAL(24,6)) > 0 AND TRY_CAST(trim(replace(trim(descuento), '%', '')) AS DECIMAL(24,6)) <= 100 THEN TRY_CAST(trim(replace(trim(descuento), '%', '')) AS DECIMAL(24,6)) END AS pct, [celular1, celular2, celular3, celular4, celular5, celular6, celular7, celular8, celular9, celular10, fijo1, fijo2, fijo3] AS ph
  FROM portfolio
), pairs AS (
  SELECT DISTINCT cuenta_c, x AS phone FROM (SELECT cuenta_c, trim(u.v) AS x FROM r, UNNEST(ph) u(v)) WHERE ((regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) BETWEEN 3000000009 AND 3599999999) OR (regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) BETWEEN 6010000000 AND 6089999999))
), rk AS (SELECT *, row_number() OVER (PARTITION BY cuenta_c ORDER BY phone) AS rn FROM pairs),
slots AS (
  SELECT cuenta_c, max(CASE WHEN rn = 1 THEN phone END) AS p1, max(CASE WHEN rn = 2 THEN phone END) AS p2, max(CASE WHEN rn = 3 THEN phone END) AS p3, max(CASE WHEN rn = 4 THEN phone END) AS p4, max(CASE WHEN rn = 5 THEN phone END) AS p5, max(CASE WHEN rn = 6 THEN phone END) AS p6, max(CASE WHEN rn = 7 THEN phone END) AS p7, max(CASE WHEN rn = 8 THEN phone END) AS p8, max(CASE WHEN rn = 9 THEN phone END) AS p9, max(CASE WHEN rn = 10 THEN phone END) AS p10, max(CASE WHEN rn = 11 THEN phone END) AS p11, max(CASE WHEN rn = 12 THEN phone END) AS p12, max(CASE WHEN rn = 13 THEN phone END) AS p13
  FROM rk WHERE rn <= 13 GROUP BY cuenta_c
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cuenta_c ORDER BY bal DESC NULLS LAST,
    identificacion ASC NULLS FIRST, cuenta2 ASC NULLS FIRST, marca ASC NULLS FIRST, origen ASC NULLS FIRST, nom ASC NULLS FIRST, referencia ASC NULLS FIRST, descuento ASC NULLS FIRST) AS brn FROM r) WHERE brn = 1
), j AS (
  SELECT b.*, s.p1, s.p2, s.p3, s.p4, s.p5, s.p6, s.p7, s.p8, s.p9, s.p10, s.p11, s.p12, s.p13,
    len(list_filter([s.p1, s.p2, s.p3, s.p4, s.p5, s.p6, s.p7, s.p8, s.p9, s.p10, s.p11, s.p12, s.p13], lambda x: (regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) BETWEEN 3000000009 AND 3599999999))) AS nm,
    len(list_filter([s.p1, s.p2, s.p3, s.p4, s.p5, s.p6, s.p7, s.p8, s.p9, s.p10, s.p11, s.p12, s.p13], lambda x: (regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) BETWEEN 6000000009 AND 6599999999))) AS nf
  FROM best b JOIN slots s ON b.cuenta_c IS NOT DISTINCT FROM s.cuenta_c
)
SELECT row_number() OVER (ORDER BY nm DESC, nf DESC, cuenta_c NULLS FIRST) AS pos, identificacion, cuenta_c AS cuenta,
  cuenta2, coalesce(p1, '') AS phone1, coalesce(p2, '') AS phone2, coalesce(p3, '') AS phone3, coalesce(p4, '') AS phone4, coalesce(p5, '') AS phone5, coalesce(p6, '') AS phone6, coalesce(p7, '') AS phone7, coalesce(p8, '') AS phone8, coalesce(p9, '') AS phone9, coalesce(p10, '') AS phone10, coalesce(p11, '') AS phone11, coalesce(p12, '') AS phone12, coalesce(p13, '') AS phone13, marca, origen,
  CASE WHEN pct IS NULL THEN CAST(trunc(bal) AS BIGINT) ELSE CAST(trunc(bal * (100 - pct) * 0.01) AS BIGINT) END AS Mod_init_cta, nom AS nombrecompleto, referencia, descuento,
  CASE WHEN nm > 0 THEN 'SI TIENE' ELSE 'NO TIENE' END AS MOVIL, CAST(nm AS INTEGER) AS "No.Movil",
  CASE WHEN nf > 0 THEN 'SI TIENE' ELSE 'NO TIENE' END AS FIJO, CAST(nf AS INTEGER) AS "No.Fijo"
FROM j
