-- Calls of the four products labelled effective or not.
WITH k AS (
  SELECT call_id, cuenta, telefono, title, status, fecha_llamada,
    CASE WHEN status IN ('Mensaje reproducido', 'Enrutamiento saliente', 'Llamada contestada', 'Llamada transferida')
         THEN 'Efectivo' ELSE 'No efectivo' END AS effectiveness
  FROM calls WHERE title IN ('Postpago', 'Equipo', 'Hogar', 'Negocios')
)
SELECT * FROM k
