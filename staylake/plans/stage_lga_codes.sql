-- Area codes as text, null tokens nulled.
SELECT CASE WHEN lga_code IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE lga_code END AS lga_code,
  CASE WHEN lga_name IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE lga_name END AS lga_name
FROM lga_codes
