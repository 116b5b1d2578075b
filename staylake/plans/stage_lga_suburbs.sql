-- Suburbs as text, null tokens nulled.
SELECT CASE WHEN lga_name IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE lga_name END AS lga_name,
  CASE WHEN suburb_name IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE suburb_name END AS suburb_name
FROM lga_suburbs
