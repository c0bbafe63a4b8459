-- Campaign-eligible portfolio rows (default parameters: all stages and sources,
-- balance 1..999999999, every discount mode).
WITH p AS (
  SELECT *,
    CASE WHEN origen = 'RR' THEN cuenta ELSE referencia END AS ref,
    TRY_CAST(trim(Mod_init_cta) AS DECIMAL(24,6)) AS bal,
    TRY_CAST(trim(replace(trim(descuento), '%', '')) AS DECIMAL(24,6)) AS raw_pct
  FROM portfolio
  WHERE (tipo_pago IS NULL OR tipo_pago IN ('', 'Pago Parcial'))
    AND marca IN ('0', '30', '60', '90', '120', '150', '180', '210', 'prechurn', 'potencial', 'castigo')
    AND origen IN ('ASCARD', 'BSCS', 'RR', 'SGA')
)
SELECT identificacion, cuenta, marca, origen, ref AS Referencia,
  CAST(trunc(bal) AS BIGINT) AS DEUDA_REAL,
  CASE WHEN raw_pct > 0 AND raw_pct <= 100 THEN raw_pct END AS pct,
  COALESCE(raw_pct > 0 AND raw_pct <= 100, false) AS has_discount
FROM p
WHERE ref IS NOT NULL AND ref <> '' AND bal IS NOT NULL
  AND CAST(trunc(bal) AS BIGINT) BETWEEN 1 AND 999999999
