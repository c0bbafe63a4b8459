-- Distinct calls, effective calls and their rate per (product, day).
WITH k AS (
  SELECT call_id, cuenta, telefono, title, status, fecha_llamada,
    CASE WHEN status IN ('Mensaje reproducido', 'Enrutamiento saliente', 'Llamada contestada', 'Llamada transferida')
         THEN 'Efectivo' ELSE 'No efectivo' END AS effectiveness
  FROM calls WHERE title IN ('Postpago', 'Equipo', 'Hogar', 'Negocios')
)
SELECT title, CAST(fecha_llamada AS DATE) AS dia, count(DISTINCT call_id) AS calls,
  count(DISTINCT call_id) FILTER (WHERE effectiveness = 'Efectivo') AS effective,
  count(DISTINCT call_id) FILTER (WHERE effectiveness = 'Efectivo') / count(DISTINCT call_id) AS rate
FROM k GROUP BY ALL
