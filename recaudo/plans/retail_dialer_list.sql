-- The retail automated-call list: unpaid holders, one row per valid phone, phone descending.
WITH r AS (
  SELECT *, CASE WHEN TRY_CAST(trim(Dias_Mora) AS INTEGER) >= 366 THEN 'Brigada' WHEN TRY_CAST(trim(Dias_Mora) AS INTEGER) >= 361 THEN 'Sin clasificar' ELSE 'Honorarios' END AS tc,
    TRY_CAST(trim(HONORARIO_REAL) AS DECIMAL(24,6)) AS fee
  FROM retail
  WHERE PAGO_REAL = 'No ha pagado' AND ESTADO_INTERMEDIO_BOT <> 'USUARIO NO ES TITULAR'
    AND NOT ULTIMO_PERFIL_MES IN ('Dificultad de Pago', 'No Asume Deuda', 'Numero Errado', 'Reclamacion')
    AND (tipo_pago IS NULL OR tipo_pago IN ('', 'Pago Parcial', 'Sin Pago'))
), r2 AS (
  SELECT *, CASE WHEN tc = 'Brigada' THEN 'Con Descuento' ELSE 'Sin Descuento' END AS ben, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(upper(Nombre), 'Ã‘', 'N'), 'Ñ', 'N'), '(^|[^\p{L}\p{N}])(SENORES|SENORA|SENOR\(A\)|SENOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SENORES|SENORA|SENOR\(A\)|SENOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SENORES|SENORA|SENOR\(A\)|SENOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '[.#$/<>*¡!?¿_\-{}+0-9]', '', 'g'), '(^|[^\p{L}\p{N}])(SENORES|SENORA|SENOR\(A\)|SENOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SENORES|SENORA|SENOR\(A\)|SENOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SENORES|SENORA|SENOR\(A\)|SENOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), ' +', ' ', 'g')) AS nom
  FROM r WHERE fee BETWEEN 1 AND 999999999
), c AS (SELECT r2.*, trim(u.x) AS phone FROM r2, UNNEST([Telefono1, Telefono2]) u(x) WHERE ((regexp_full_match(trim(u.x), '[0-9]+') AND TRY_CAST(trim(u.x) AS BIGINT) BETWEEN 3000000009 AND 3599999999) OR (regexp_full_match(trim(u.x), '[0-9]+') AND TRY_CAST(trim(u.x) AS BIGINT) BETWEEN 6010000009 AND 6089999999))),
d AS (
  SELECT *, row_number() OVER (PARTITION BY phone ORDER BY fee DESC NULLS LAST,
    Llave ASC NULLS FIRST, Identificacion ASC NULLS FIRST, Marca ASC NULLS FIRST, Credito ASC NULLS FIRST, Franja ASC NULLS FIRST, nom ASC NULLS FIRST, tc ASC NULLS FIRST, Dias_Mora ASC NULLS FIRST, ben ASC NULLS FIRST, HONORARIO_REAL ASC NULLS FIRST) AS rn
  FROM c
)
SELECT row_number() OVER (ORDER BY phone DESC) AS pos, Identificacion AS "VENDOR LEAD CODE", Marca AS "SOURCE ID",
  phone AS "PHONE NUMBER", '' AS "TITLE", Credito AS "FIRST NAME", '' AS "**", Franja AS "LAST NAME", nom AS "NOMBRE",
  tc AS "Tipo de Cliente", Dias_Mora AS "Dias_Mora", ben AS "Beneficio", HONORARIO_REAL AS "Honorarios"
FROM d WHERE rn = 1
