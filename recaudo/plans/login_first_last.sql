-- Each login row with its first entry time, last exit time and the date part of fecha.
SELECT usuario, nombre, campana, split_part(fecha, ' ', 1) AS fecha,
  trim(string_split(usuhoraentrada, ',')[1]) AS usuhoraentrada,
  trim(string_split(usuhorasalida, ',')[-1]) AS usuhorasalida
FROM logins
