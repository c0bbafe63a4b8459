-- Each portfolio row's debtor, cleaned name, scrubbed e-mail slots and stage.
SELECT identificacion, cuenta, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(upper(nombrecompleto), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '[.#$/<>*]', '', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), '(^|[^\p{L}\p{N}])(SEÑORES|SEÑORA|SEÑOR\(A\)|SEÑOR|SR/SRA|SR\(A\)|SRA|SR)\.?([^\p{L}\p{N}]|$)', '\1\3', 'g'), ' +', ' ', 'g')) AS nombrecompleto, CASE WHEN email IS NULL THEN NULL WHEN regexp_matches(lower(email), 'notiene|nocorreo|sincorreo') THEN '0' ELSE trim(lower(regexp_replace(regexp_replace(email, '^\s*[0-9]+\.\s+', ''), '[#&";,/<>*]', '', 'g'))) END AS email,
  CASE WHEN email1 IS NULL THEN NULL WHEN regexp_matches(lower(email1), 'notiene|nocorreo|sincorreo') THEN '0' ELSE trim(lower(regexp_replace(regexp_replace(email1, '^\s*[0-9]+\.\s+', ''), '[#&";,/<>*]', '', 'g'))) END AS email1, CASE WHEN email2 IS NULL THEN NULL WHEN regexp_matches(lower(email2), 'notiene|nocorreo|sincorreo') THEN '0' ELSE trim(lower(regexp_replace(regexp_replace(email2, '^\s*[0-9]+\.\s+', ''), '[#&";,/<>*]', '', 'g'))) END AS email2, marca
FROM portfolio
