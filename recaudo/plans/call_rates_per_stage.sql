-- Distinct and effective calls of the four products per stage and source of the called account.
WITH k AS (
  SELECT call_id, cuenta, telefono, title, status, fecha_llamada,
    CASE WHEN status IN ('Mensaje reproducido', 'Enrutamiento saliente', 'Llamada contestada', 'Llamada transferida')
         THEN 'Efectivo' ELSE 'No efectivo' END AS effectiveness
  FROM calls WHERE title IN ('Postpago', 'Equipo', 'Hogar', 'Negocios')
), acc AS (
  SELECT * FROM (
    SELECT replace(trim(cuenta), '-', '') AS account, marca, origen, CAST(trunc(TRY_CAST(trim(Mod_init_cta) AS DECIMAL(24,6))) AS BIGINT) AS debt,
      row_number() OVER (PARTITION BY replace(trim(cuenta), '-', '') ORDER BY CAST(trunc(TRY_CAST(trim(Mod_init_cta) AS DECIMAL(24,6))) AS BIGINT) DESC NULLS LAST,
        marca ASC NULLS FIRST, origen ASC NULLS FIRST) AS rn
    FROM portfolio WHERE cuenta IS NOT NULL AND replace(trim(cuenta), '-', '') <> ''
  ) WHERE rn = 1
),
pa AS (
  SELECT replace(trim(cuenta), '-', '') AS account, count(DISTINCT call_id) AS calls,
    count(DISTINCT call_id) FILTER (WHERE effectiveness = 'Efectivo') AS effective
  FROM k GROUP BY 1
), g AS (
  SELECT marca, origen, count(*) AS called_accounts, CAST(sum(calls) AS BIGINT) AS calls,
    CAST(sum(effective) AS BIGINT) AS effective
  FROM acc JOIN pa USING (account) GROUP BY ALL
)
SELECT *, effective / calls AS rate FROM g
