-- Rows, distinct accounts and discounted debt per (source, band) over the whole portfolio.
WITH a AS (
  SELECT origen, replace(cuenta, '-', '') AS account, CASE WHEN CASE WHEN TRY_CAST(trim(replace(trim(descuento), '%', '')) AS DECIMAL(24,6)) > 0 AND TRY_CAST(trim(replace(trim(descuento), '%', '')) AS DECIMAL(24,6)) <= 100 THEN TRY_CAST(trim(replace(trim(descuento), '%', '')) AS DECIMAL(24,6)) END IS NULL THEN CAST(trunc(TRY_CAST(trim(Mod_init_cta) AS DECIMAL(24,6))) AS BIGINT) ELSE CAST(trunc(TRY_CAST(trim(Mod_init_cta) AS DECIMAL(24,6)) * (100 - CASE WHEN TRY_CAST(trim(replace(trim(descuento), '%', '')) AS DECIMAL(24,6)) > 0 AND TRY_CAST(trim(replace(trim(descuento), '%', '')) AS DECIMAL(24,6)) <= 100 THEN TRY_CAST(trim(replace(trim(descuento), '%', '')) AS DECIMAL(24,6)) END) * 0.01) AS BIGINT) END AS amount FROM portfolio
)
SELECT origen, CASE WHEN amount IS NULL THEN NULL WHEN amount <= 20000 THEN '1 Menos a 20 mil' WHEN amount <= 50000 THEN '2 Entre 20 a 50 mil' WHEN amount <= 100000 THEN '3 Entre 50 a 100 mil' WHEN amount <= 150000 THEN '4 Entre 100 a 150 mil' WHEN amount <= 200000 THEN '5 Entre 150 mil a 200 mil' WHEN amount <= 300000 THEN '6 Entre 200 mil a 300 mil' WHEN amount <= 500000 THEN '7 Entre 300 mil a 500 mil' WHEN amount <= 1000000 THEN '8 Entre 500 mil a 1 Millón' WHEN amount <= 2000000 THEN '9 Entre 1 a 2 millones' ELSE '9.1 Mayor a 2 millones' END AS Rango, count(*) AS rows, count(DISTINCT account) AS accounts,
  CAST(sum(amount) AS BIGINT) AS debt
FROM a GROUP BY ALL
