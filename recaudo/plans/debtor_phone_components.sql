-- Debtors linked through shared valid phones: each debtor's group (smallest debtor id of its
-- connected component), the group's size and the debtor's distinct phones.
WITH RECURSIVE edges AS (
  SELECT DISTINCT identificacion, trim(u.v) AS phone FROM portfolio, UNNEST([celular1, celular2, celular3, celular4, celular5, celular6, celular7, celular8, celular9, celular10, fijo1, fijo2, fijo3, min]) u(v)
  WHERE ((regexp_full_match(trim(u.v), '[0-9]+') AND TRY_CAST(trim(u.v) AS BIGINT) BETWEEN 3000000009 AND 3599999999) OR (regexp_full_match(trim(u.v), '[0-9]+') AND TRY_CAST(trim(u.v) AS BIGINT) BETWEEN 6010000009 AND 6089999999))
), links AS (
  SELECT DISTINCT a.identificacion AS d1, b.identificacion AS d2 FROM edges a JOIN edges b ON a.phone = b.phone
), debtors AS (SELECT DISTINCT identificacion FROM portfolio),
reach(d, r) AS (
  SELECT identificacion, identificacion FROM debtors
  UNION
  SELECT reach.d, links.d2 FROM reach JOIN links ON reach.r = links.d1
), g AS (SELECT d, min(r) AS group_id FROM reach GROUP BY d),
sizes AS (SELECT group_id, count(*) AS group_size FROM g GROUP BY group_id),
np AS (SELECT identificacion, count(*) AS n_phones FROM edges GROUP BY identificacion)
SELECT g.d AS identificacion, g.group_id, sizes.group_size, coalesce(np.n_phones, 0) AS n_phones
FROM g JOIN sizes USING (group_id) LEFT JOIN np ON np.identificacion = g.d
