-- Host dimension: one row per staged row.
SELECT host_id, host_name, CAST(strptime(host_since, '%d/%m/%Y') AS DATE) AS host_since, host_superhost,
  lower(host_neighbourhood) AS host_neighbourhood
FROM stage_listings
