-- Portfolio rows whose account (trimmed, without '-') is in no earlier campaign file.
SELECT p.* FROM portfolio p
WHERE p.cuenta IS NULL OR replace(trim(cuenta), '-', '') = '' OR NOT EXISTS (
  SELECT 1 FROM portfolio_history h
  WHERE replace(trim(h.cuenta), '-', '') = replace(trim(p.cuenta), '-', ''))
