-- The SMS send list with default parameters, sent at 2026-02-01 09:30 on SMS_NORMAL:
-- one row per (account without '-', valid mobile), best row by highest DEUDA_REAL then
-- smallest remaining columns, with the 21 messages.
WITH p AS (
  SELECT *,
    CASE WHEN origen = 'RR' THEN cuenta ELSE referencia END AS ref,
    TRY_CAST(trim(Mod_init_cta) AS DECIMAL(24,6)) AS bal,
    TRY_CAST(trim(replace(trim(descuento), '%', '')) AS DECIMAL(24,6)) AS raw_pct
  FROM portfolio
  WHERE (tipo_pago IS NULL OR tipo_pago IN ('', 'Pago Parcial'))
    AND marca IN ('0', '30', '60', '90', '120', '150', '180', '210', 'prechurn', 'potencial', 'castigo')
    AND origen IN ('ASCARD', 'BSCS', 'RR', 'SGA')
), e AS (
  SELECT *, CASE WHEN raw_pct > 0 AND raw_pct <= 100 THEN raw_pct END AS pct
  FROM p
  WHERE ref IS NOT NULL AND ref <> '' AND bal IS NOT NULL
    AND CAST(trunc(bal) AS BIGINT) BETWEEN 1 AND 999999999
), v AS (
  SELECT celular1, celular2, celular3, celular4, celular5, celular6, celular7, celular8, celular9, celular10,
    plan, fechapromesa,
    identificacion AS Identificacion_, replace(cuenta, '-', '') AS Cuenta_Next, cuenta2 AS Cuenta_,
    fecha_asignacion AS Fecha_Asignacion_, marca AS Edad_Mora, origen AS CRM,
    CASE WHEN pct IS NULL THEN CAST(trunc(bal) AS BIGINT)
         ELSE CAST(trunc(bal * (100 - pct) * 0.01) AS BIGINT) END AS Saldo_Asignado,
    customer_type_id AS Segmento, trim(regexp_replace(
      regexp_replace(regexp_replace(regexp_replace(
        regexp_replace(
          regexp_replace(regexp_replace(regexp_replace(upper(nombrecompleto), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'),
          '[.#$/<>*]', '', 'g'),
        '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'),
      ' +', ' ', 'g')) AS Nombre_Completo, ref AS Referencia_, min AS Min_,
    descuento AS DCTO, CAST(trunc(bal) AS BIGINT) AS DEUDA_REAL, fecha_vencimiento AS FLP,
    CASE origen WHEN 'BSCS' THEN 'Postpago' WHEN 'ASCARD' THEN 'Equipo' WHEN 'RR' THEN 'Hogar'
                WHEN 'SGA' THEN 'Negocios' ELSE origen END AS PRODUCTO,
    tipo_pago AS TIPO_PAGO_
  FROM e
), v2 AS (
  SELECT *, '$ ' || format('{:,}', Saldo_Asignado) AS Form_Moneda,
    CASE WHEN Saldo_Asignado IS NULL THEN NULL
      WHEN Saldo_Asignado <= 20000 THEN '1 Menos a 20 mil'
      WHEN Saldo_Asignado <= 50000 THEN '2 Entre 20 a 50 mil'
      WHEN Saldo_Asignado <= 100000 THEN '3 Entre 50 a 100 mil'
      WHEN Saldo_Asignado <= 150000 THEN '4 Entre 100 a 150 mil'
      WHEN Saldo_Asignado <= 200000 THEN '5 Entre 150 mil a 200 mil'
      WHEN Saldo_Asignado <= 300000 THEN '6 Entre 200 mil a 300 mil'
      WHEN Saldo_Asignado <= 500000 THEN '7 Entre 300 mil a 500 mil'
      WHEN Saldo_Asignado <= 1000000 THEN '8 Entre 500 mil a 1 Millón'
      WHEN Saldo_Asignado <= 2000000 THEN '9 Entre 1 a 2 millones'
      ELSE '9.1 Mayor a 2 millones' END AS Rango
  FROM v
), c AS (
  SELECT v2.*, trim(s.val) AS Dato_Contacto
  FROM v2, UNNEST([celular1, celular2, celular3, celular4, celular5, celular6, celular7, celular8, celular9, celular10]) AS s(val)
  WHERE regexp_full_match(trim(s.val), '[0-9]+')
    AND TRY_CAST(trim(s.val) AS BIGINT) BETWEEN 3000000009 AND 3599999999
), d AS (
  SELECT *, row_number() OVER (PARTITION BY Cuenta_Next, Dato_Contacto ORDER BY DEUDA_REAL DESC,
    Identificacion_ ASC NULLS FIRST, Cuenta_ ASC NULLS FIRST, Fecha_Asignacion_ ASC NULLS FIRST,
    Edad_Mora ASC NULLS FIRST, CRM ASC NULLS FIRST, Saldo_Asignado ASC NULLS FIRST, Segmento ASC NULLS FIRST,
    Form_Moneda ASC NULLS FIRST, Nombre_Completo ASC NULLS FIRST, Rango ASC NULLS FIRST, Referencia_ ASC NULLS FIRST,
    Min_ ASC NULLS FIRST, DCTO ASC NULLS FIRST, FLP ASC NULLS FIRST, PRODUCTO ASC NULLS FIRST, plan ASC NULLS FIRST,
    fechapromesa ASC NULLS FIRST, TIPO_PAGO_ ASC NULLS FIRST) AS rn
  FROM c
)
SELECT Identificacion_ AS Identificacion, Cuenta_Next, Cuenta_ AS Cuenta, Fecha_Asignacion_ AS Fecha_Asignacion,
  Edad_Mora, CRM, Saldo_Asignado, Segmento, Form_Moneda, Nombre_Completo, Rango, Referencia_ AS Referencia,
  Min_ AS Min, Dato_Contacto,
  'SMS_NORMAL' AS Canal, '09' AS Hora_Envio, '09:30' AS Hora_Real, '01/02/2026' AS Fecha_Envio,
  DCTO, DEUDA_REAL, FLP, PRODUCTO, plan, fechapromesa, TIPO_PAGO_ AS TIPO_PAGO,
  '' AS SMS_0,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': tu servicio ' || PRODUCTO || ' tiene un saldo de ' || Form_Moneda || '. Paga con la referencia ' || Referencia_ || '.' ELSE 'Tu operador' || ': tu equipo ' || PRODUCTO || ' tiene un saldo de ' || Form_Moneda || '. Paga con la referencia ' || Referencia_ || '.' END AS SMS_1,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': evita la suspension de ' || PRODUCTO || '. Saldo ' || Form_Moneda || ', referencia ' || Referencia_ || '.' ELSE 'Tu operador' || ': evita el reporte de tu equipo ' || PRODUCTO || '. Saldo ' || Form_Moneda || ', referencia ' || Referencia_ || '.' END AS SMS_2,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': recuerda pagar ' || Form_Moneda || ' de ' || PRODUCTO || ' con la referencia ' || Referencia_ || '.' ELSE 'Tu operador' || ': recuerda pagar ' || Form_Moneda || ' del equipo ' || PRODUCTO || ' con la referencia ' || Referencia_ || '.' END AS SMS_3,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': tu cuenta ' || PRODUCTO || ' esta en mora por ' || Form_Moneda || '. Referencia ' || Referencia_ || '.' ELSE 'Tu operador' || ': la cuota de tu equipo ' || PRODUCTO || ' esta en mora por ' || Form_Moneda || '. Referencia ' || Referencia_ || '.' END AS SMS_4,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': ponte al dia en ' || PRODUCTO || ': ' || Form_Moneda || '. Paga en linea con ' || Referencia_ || '.' ELSE 'Tu operador' || ': ponte al dia con tu equipo ' || PRODUCTO || ': ' || Form_Moneda || '. Paga en linea con ' || Referencia_ || '.' END AS SMS_5,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': aun no registramos tu pago de ' || PRODUCTO || ' por ' || Form_Moneda || '. Referencia ' || Referencia_ || '.' ELSE 'Tu operador' || ': aun no registramos el pago de tu equipo ' || PRODUCTO || ' por ' || Form_Moneda || '. Referencia ' || Referencia_ || '.' END AS SMS_6,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': normaliza ' || PRODUCTO || ' hoy pagando ' || Form_Moneda || ' con la referencia ' || Referencia_ || '.' ELSE 'Tu operador' || ': normaliza tu equipo ' || PRODUCTO || ' hoy pagando ' || Form_Moneda || ' con la referencia ' || Referencia_ || '.' END AS SMS_7,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': tienes un acuerdo pendiente en ' || PRODUCTO || ' de ' || Form_Moneda || '. Referencia ' || Referencia_ || '.' ELSE 'Tu operador' || ': tienes un acuerdo pendiente del equipo ' || PRODUCTO || ' de ' || Form_Moneda || '. Referencia ' || Referencia_ || '.' END AS SMS_8,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': paga ' || Form_Moneda || ' de ' || PRODUCTO || ' y conserva tu servicio. Referencia ' || Referencia_ || '.' ELSE 'Tu operador' || ': paga ' || Form_Moneda || ' del equipo ' || PRODUCTO || ' y evita cobros adicionales. Referencia ' || Referencia_ || '.' END AS SMS_9,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': ultimo aviso para ' || PRODUCTO || ': saldo ' || Form_Moneda || ', referencia ' || Referencia_ || '.' ELSE 'Tu operador' || ': ultimo aviso para tu equipo ' || PRODUCTO || ': saldo ' || Form_Moneda || ', referencia ' || Referencia_ || '.' END AS SMS_10,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': descuento de ' || DCTO || ' en ' || PRODUCTO || '. Paga ' || Form_Moneda || ' antes de ' || FLP || ' con la referencia ' || Referencia_ || '.' ELSE 'Tu operador' || ': descuento de ' || DCTO || ' en tu equipo ' || PRODUCTO || '. Paga ' || Form_Moneda || ' antes de ' || FLP || ' con la referencia ' || Referencia_ || '.' END AS SMS_11,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': tu deuda de ' || PRODUCTO || ' es ' || Form_Moneda || '. Comunicate a ' || 'nuestra linea de atencion' || '. Referencia ' || Referencia_ || '.' ELSE 'Tu operador' || ': la deuda de tu equipo ' || PRODUCTO || ' es ' || Form_Moneda || '. Comunicate a ' || 'nuestra linea de atencion' || '. Referencia ' || Referencia_ || '.' END AS SMS_12,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': ' || PRODUCTO || ' - saldo pendiente ' || Form_Moneda || ' - referencia ' || Referencia_ || '.' ELSE 'Tu operador' || ': equipo ' || PRODUCTO || ' - saldo pendiente ' || Form_Moneda || ' - referencia ' || Referencia_ || '.' END AS SMS_13,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': queremos ayudarte con ' || PRODUCTO || '. Saldo ' || Form_Moneda || '. Referencia ' || Referencia_ || '.' ELSE 'Tu operador' || ': queremos ayudarte con tu equipo ' || PRODUCTO || '. Saldo ' || Form_Moneda || '. Referencia ' || Referencia_ || '.' END AS SMS_14,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': paga ' || Form_Moneda || ' de ' || PRODUCTO || ' en bancos o en linea con la referencia ' || Referencia_ || '.' ELSE 'Tu operador' || ': paga ' || Form_Moneda || ' del equipo ' || PRODUCTO || ' en bancos o en linea con la referencia ' || Referencia_ || '.' END AS SMS_15,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': usa la referencia ' || Referencia_ || ' para pagar ' || Form_Moneda || ' de ' || PRODUCTO || '.' ELSE 'Tu operador' || ': usa la referencia ' || Referencia_ || ' para pagar ' || Form_Moneda || ' del equipo ' || PRODUCTO || '.' END AS SMS_16,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': tu servicio ' || PRODUCTO || ' puede ser suspendido. Paga ' || Form_Moneda || ', referencia ' || Referencia_ || '.' ELSE 'Tu operador' || ': tu equipo ' || PRODUCTO || ' puede ser bloqueado. Paga ' || Form_Moneda || ', referencia ' || Referencia_ || '.' END AS SMS_17,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': si ya pagaste ' || Form_Moneda || ' de ' || PRODUCTO || ', ignora este mensaje. Referencia ' || Referencia_ || '.' ELSE 'Tu operador' || ': si ya pagaste ' || Form_Moneda || ' del equipo ' || PRODUCTO || ', ignora este mensaje. Referencia ' || Referencia_ || '.' END AS SMS_18,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': financia el saldo de ' || PRODUCTO || ' (' || Form_Moneda || '). Referencia ' || Referencia_ || ', ' || 'nuestra linea de atencion' || '.' ELSE 'Tu operador' || ': financia el saldo de tu equipo ' || PRODUCTO || ' (' || Form_Moneda || '). Referencia ' || Referencia_ || ', ' || 'nuestra linea de atencion' || '.' END AS SMS_19,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': evita intereses en ' || PRODUCTO || ': paga ' || Form_Moneda || ' con ' || Referencia_ || '.' ELSE 'Tu operador' || ': evita intereses en tu equipo ' || PRODUCTO || ': paga ' || Form_Moneda || ' con ' || Referencia_ || '.' END AS SMS_20,
  CASE WHEN CRM IN ('BSCS', 'RR', 'SGA') THEN 'Tu operador' || ': gracias por ser cliente de ' || PRODUCTO || '. Saldo ' || Form_Moneda || ', referencia ' || Referencia_ || '.' ELSE 'Tu operador' || ': gracias por ser cliente. Saldo de tu equipo ' || PRODUCTO || ': ' || Form_Moneda || ', referencia ' || Referencia_ || '.' END AS SMS_21
FROM d WHERE rn = 1
