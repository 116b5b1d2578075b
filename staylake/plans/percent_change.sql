-- Neighbourhood activity change: active and inactive rows, the previous month's counts in text order, and percent changes.
WITH counts AS (
  SELECT listing_neighbourhood, month_year,
    count(CASE WHEN has_availability = 't' THEN 1 END) AS total_active_listings,
    count(CASE WHEN has_availability = 'f' THEN 1 END) AS total_inactive_listings
  FROM dim_listing
  GROUP BY listing_neighbourhood, month_year
), lagged AS (
  SELECT *,
    lag(total_active_listings) OVER (PARTITION BY listing_neighbourhood ORDER BY month_year) AS previous_total_active_listings,
    lag(total_inactive_listings) OVER (PARTITION BY listing_neighbourhood ORDER BY month_year) AS previous_total_inactive_listings
  FROM counts
)
SELECT listing_neighbourhood, month_year, total_active_listings, total_inactive_listings,
  previous_total_active_listings, previous_total_inactive_listings,
  CASE WHEN previous_total_active_listings IS NOT NULL AND previous_total_active_listings <> 0 THEN CAST(sign(((total_active_listings - previous_total_active_listings) * 100)) * ((2 * abs(((total_active_listings - previous_total_active_listings) * 100)) + previous_total_active_listings) // (2 * previous_total_active_listings)) AS BIGINT)::VARCHAR || '%' END AS percentage_change_active,
  CASE WHEN previous_total_inactive_listings IS NOT NULL AND previous_total_inactive_listings <> 0 THEN CAST(sign(((total_inactive_listings - previous_total_inactive_listings) * 100)) * ((2 * abs(((total_inactive_listings - previous_total_inactive_listings) * 100)) + previous_total_inactive_listings) // (2 * previous_total_inactive_listings)) AS BIGINT)::VARCHAR || '%' END AS percentage_change_inactive
FROM lagged
