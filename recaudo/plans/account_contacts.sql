-- Every usable phone and address once per account, with its type and source columns.
WITH r AS (SELECT replace(cuenta, '-', '') AS acct, * FROM portfolio),
ids AS (SELECT acct, min(identificacion) AS identificacion FROM r GROUP BY acct),
c AS (
  SELECT acct, 'celular1' AS slot, trim(celular1) AS contacto, CASE WHEN (regexp_full_match(trim(celular1), '[0-9]+') AND TRY_CAST(trim(celular1) AS BIGINT) BETWEEN 3000000009 AND 3599999999) THEN 'MOVIL' WHEN (regexp_full_match(trim(celular1), '[0-9]+') AND TRY_CAST(trim(celular1) AS BIGINT) BETWEEN 6010000009 AND 6089999999) THEN 'FIJO' END AS tipo FROM r UNION ALL SELECT acct, 'celular2' AS slot, trim(celular2) AS contacto, CASE WHEN (regexp_full_match(trim(celular2), '[0-9]+') AND TRY_CAST(trim(celular2) AS BIGINT) BETWEEN 3000000009 AND 3599999999) THEN 'MOVIL' WHEN (regexp_full_match(trim(celular2), '[0-9]+') AND TRY_CAST(trim(celular2) AS BIGINT) BETWEEN 6010000009 AND 6089999999) THEN 'FIJO' END AS tipo FROM r UNION ALL SELECT acct, 'celular3' AS slot, trim(celular3) AS contacto, CASE WHEN (regexp_full_match(trim(celular3), '[0-9]+') AND TRY_CAST(trim(celular3) AS BIGINT) BETWEEN 3000000009 AND 3599999999) THEN 'MOVIL' WHEN (regexp_full_match(trim(celular3), '[0-9]+') AND TRY_CAST(trim(celular3) AS BIGINT) BETWEEN 6010000009 AND 6089999999) THEN 'FIJO' END AS tipo FROM r UNION ALL SELECT acct, 'celular4' AS slot, trim(celular4) AS contacto, CASE WHEN (regexp_full_match(trim(celular4), '[0-9]+') AND TRY_CAST(trim(celular4) AS BIGINT) BETWEEN 3000000009 AND 3599999999) THEN 'MOVIL' WHEN (regexp_full_match(trim(celular4), '[0-9]+') AND TRY_CAST(trim(celular4) AS BIGINT) BETWEEN 6010000009 AND 6089999999) THEN 'FIJO' END AS tipo FROM r UNION ALL SELECT acct, 'celular5' AS slot, trim(celular5) AS contacto, CASE WHEN (regexp_full_match(trim(celular5), '[0-9]+') AND TRY_CAST(trim(celular5) AS BIGINT) BETWEEN 3000000009 AND 3599999999) THEN 'MOVIL' WHEN (regexp_full_match(trim(celular5), '[0-9]+') AND TRY_CAST(trim(celular5) AS BIGINT) BETWEEN 6010000009 AND 6089999999) THEN 'FIJO' END AS tipo FROM r UNION ALL SELECT acct, 'celular6' AS slot, trim(celular6) AS contacto, CASE WHEN (regexp_full_match(trim(celular6), '[0-9]+') AND TRY_CAST(trim(celular6) AS BIGINT) BETWEEN 3000000009 AND 3599999999) THEN 'MOVIL' WHEN (regexp_full_match(trim(celular6), '[0-9]+') AND TRY_CAST(trim(celular6) AS BIGINT) BETWEEN 6010000009 AND 6089999999) THEN 'FIJO' END AS tipo FROM r UNION ALL SELECT acct, 'celular7' AS slot, trim(celular7) AS contacto, CASE WHEN (regexp_full_match(trim(celular7), '[0-9]+') AND TRY_CAST(trim(celular7) AS BIGINT) BETWEEN 3000000009 AND 3599999999) THEN 'MOVIL' WHEN (regexp_full_match(trim(celular7), '[0-9]+') AND TRY_CAST(trim(celular7) AS BIGINT) BETWEEN 6010000009 AND 6089999999) THEN 'FIJO' END AS tipo FROM r UNION ALL SELECT acct, 'celular8' AS slot, trim(celular8) AS contacto, CASE WHEN (regexp_full_match(trim(celular8), '[0-9]+') AND TRY_CAST(trim(celular8) AS BIGINT) BETWEEN 3000000009 AND 3599999999) THEN 'MOVIL' WHEN (regexp_full_match(trim(celular8), '[0-9]+') AND TRY_CAST(trim(celular8) AS BIGINT) BETWEEN 6010000009 AND 6089999999) THEN 'FIJO' END AS tipo FROM r UNION ALL SELECT acct, 'celular9' AS slot, trim(celular9) AS contacto, CASE WHEN (regexp_full_match(trim(celular9), '[0-9]+') AND TRY_CAST(trim(celular9) AS BIGINT) BETWEEN 3000000009 AND 3599999999) THEN 'MOVIL' WHEN (regexp_full_match(trim(celular9), '[0-9]+') AND TRY_CAST(trim(celular9) AS BIGINT) BETWEEN 6010000009 AND 6089999999) THEN 'FIJO' END AS tipo FROM r UNION ALL SELECT acct, 'celular10' AS slot, trim(celular10) AS contacto, CASE WHEN (regexp_full_match(trim(celular10), '[0-9]+') AND TRY_CAST(trim(celular10) AS BIGINT) BETWEEN 3000000009 AND 3599999999) THEN 'MOVIL' WHEN (regexp_full_match(trim(celular10), '[0-9]+') AND TRY_CAST(trim(celular10) AS BIGINT) BETWEEN 6010000009 AND 6089999999) THEN 'FIJO' END AS tipo FROM r UNION ALL SELECT acct, 'fijo1' AS slot, trim(fijo1) AS contacto, CASE WHEN (regexp_full_match(trim(fijo1), '[0-9]+') AND TRY_CAST(trim(fijo1) AS BIGINT) BETWEEN 3000000009 AND 3599999999) THEN 'MOVIL' WHEN (regexp_full_match(trim(fijo1), '[0-9]+') AND TRY_CAST(trim(fijo1) AS BIGINT) BETWEEN 6010000009 AND 6089999999) THEN 'FIJO' END AS tipo FROM r UNION ALL SELECT acct, 'fijo2' AS slot, trim(fijo2) AS contacto, CASE WHEN (regexp_full_match(trim(fijo2), '[0-9]+') AND TRY_CAST(trim(fijo2) AS BIGINT) BETWEEN 3000000009 AND 3599999999) THEN 'MOVIL' WHEN (regexp_full_match(trim(fijo2), '[0-9]+') AND TRY_CAST(trim(fijo2) AS BIGINT) BETWEEN 6010000009 AND 6089999999) THEN 'FIJO' END AS tipo FROM r UNION ALL SELECT acct, 'fijo3' AS slot, trim(fijo3) AS contacto, CASE WHEN (regexp_full_match(trim(fijo3), '[0-9]+') AND TRY_CAST(trim(fijo3) AS BIGINT) BETWEEN 3000000009 AND 3599999999) THEN 'MOVIL' WHEN (regexp_full_match(trim(fijo3), '[0-9]+') AND TRY_CAST(trim(fijo3) AS BIGINT) BETWEEN 6010000009 AND 6089999999) THEN 'FIJO' END AS tipo FROM r UNION ALL SELECT acct, 'min' AS slot, trim(min) AS contacto, CASE WHEN (regexp_full_match(trim(min), '[0-9]+') AND TRY_CAST(trim(min) AS BIGINT) BETWEEN 3000000009 AND 3599999999) THEN 'MOVIL' WHEN (regexp_full_match(trim(min), '[0-9]+') AND TRY_CAST(trim(min) AS BIGINT) BETWEEN 6010000009 AND 6089999999) THEN 'FIJO' END AS tipo FROM r
  UNION ALL
  SELECT acct, 'email', trim(lower(email)), CASE WHEN NOT (trim(lower(email)) IS NULL OR NOT contains(trim(lower(email)), '@') OR contains(trim(lower(email)), 'sin segmento') OR contains(trim(lower(email)), 'notiene') OR contains(trim(lower(email)), 'nousa') OR contains(trim(lower(email)), 'nobrinda') OR contains(trim(lower(email)), '000@00.com.co') OR contains(trim(lower(email)), 'nolorecuerda') OR contains(trim(lower(email)), 'notengo') OR contains(trim(lower(email)), 'noposee') OR contains(trim(lower(email)), 'nosirve') OR contains(trim(lower(email)), 'notien') OR contains(trim(lower(email)), 'noutili') OR contains(trim(lower(email)), 'nomanej') OR contains(trim(lower(email)), 'nolegust') OR contains(trim(lower(email)), 'nohay') OR contains(trim(lower(email)), 'nocorreo') OR contains(trim(lower(email)), 'noindic') OR contains(trim(lower(email)), '@gamil') OR contains(trim(lower(email)), 'pendienteconfirmar') OR contains(trim(lower(email)), 'sincorreo') OR contains(trim(lower(email)), 'pendienteporcrearclaro') OR contains(trim(lower(email)), 'correo.claro') OR contains(trim(lower(email)), 'crearclaro')) THEN CASE WHEN length(trim(lower(email))) - length(replace(trim(lower(email)), '@', '')) = 1 THEN 'EMAIL' ELSE 'DELIMITAR' END END FROM r UNION ALL SELECT acct, 'email1', trim(lower(email1)), CASE WHEN NOT (trim(lower(email1)) IS NULL OR NOT contains(trim(lower(email1)), '@') OR contains(trim(lower(email1)), 'sin segmento') OR contains(trim(lower(email1)), 'notiene') OR contains(trim(lower(email1)), 'nousa') OR contains(trim(lower(email1)), 'nobrinda') OR contains(trim(lower(email1)), '000@00.com.co') OR contains(trim(lower(email1)), 'nolorecuerda') OR contains(trim(lower(email1)), 'notengo') OR contains(trim(lower(email1)), 'noposee') OR contains(trim(lower(email1)), 'nosirve') OR contains(trim(lower(email1)), 'notien') OR contains(trim(lower(email1)), 'noutili') OR contains(trim(lower(email1)), 'nomanej') OR contains(trim(lower(email1)), 'nolegust') OR contains(trim(lower(email1)), 'nohay') OR contains(trim(lower(email1)), 'nocorreo') OR contains(trim(lower(email1)), 'noindic') OR contains(trim(lower(email1)), '@gamil') OR contains(trim(lower(email1)), 'pendienteconfirmar') OR contains(trim(lower(email1)), 'sincorreo') OR contains(trim(lower(email1)), 'pendienteporcrearclaro') OR contains(trim(lower(email1)), 'correo.claro') OR contains(trim(lower(email1)), 'crearclaro')) THEN CASE WHEN length(trim(lower(email1))) - length(replace(trim(lower(email1)), '@', '')) = 1 THEN 'EMAIL' ELSE 'DELIMITAR' END END FROM r UNION ALL SELECT acct, 'email2', trim(lower(email2)), CASE WHEN NOT (trim(lower(email2)) IS NULL OR NOT contains(trim(lower(email2)), '@') OR contains(trim(lower(email2)), 'sin segmento') OR contains(trim(lower(email2)), 'notiene') OR contains(trim(lower(email2)), 'nousa') OR contains(trim(lower(email2)), 'nobrinda') OR contains(trim(lower(email2)), '000@00.com.co') OR contains(trim(lower(email2)), 'nolorecuerda') OR contains(trim(lower(email2)), 'notengo') OR contains(trim(lower(email2)), 'noposee') OR contains(trim(lower(email2)), 'nosirve') OR contains(trim(lower(email2)), 'notien') OR contains(trim(lower(email2)), 'noutili') OR contains(trim(lower(email2)), 'nomanej') OR contains(trim(lower(email2)), 'nolegust') OR contains(trim(lower(email2)), 'nohay') OR contains(trim(lower(email2)), 'nocorreo') OR contains(trim(lower(email2)), 'noindic') OR contains(trim(lower(email2)), '@gamil') OR contains(trim(lower(email2)), 'pendienteconfirmar') OR contains(trim(lower(email2)), 'sincorreo') OR contains(trim(lower(email2)), 'pendienteporcrearclaro') OR contains(trim(lower(email2)), 'correo.claro') OR contains(trim(lower(email2)), 'crearclaro')) THEN CASE WHEN length(trim(lower(email2))) - length(replace(trim(lower(email2)), '@', '')) = 1 THEN 'EMAIL' ELSE 'DELIMITAR' END END FROM r
), g AS (
  SELECT acct, contacto, min(tipo) AS tipo, list_sort(list(DISTINCT slot)) AS slots FROM c WHERE tipo IS NOT NULL GROUP BY ALL
)
SELECT g.acct AS cuenta, contacto, tipo, ids.identificacion, slots FROM g JOIN ids ON g.acct IS NOT DISTINCT FROM ids.acct
