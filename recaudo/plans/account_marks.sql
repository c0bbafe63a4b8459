-- The marks feed's seven columns as delivered.
SELECT CUENTA, CRM_Origen, Edad_de_Deuda, POTENCIAL_MARK, PREPOTENCIAL_MARK, WRITE_MARK, TYPE_ID FROM marks
