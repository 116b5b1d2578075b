-- Property revenue: distinct listings, revenue over all rows, revenue per listing.
SELECT month_year, property_type, room_type, accommodates, total_listings, rev,
  CASE WHEN total_listings > 0 THEN rev / total_listings END AS avg_rev
FROM (
  SELECT property_type, room_type, accommodates, month_year, count(DISTINCT listing_id) AS total_listings,
    CAST(sum(price * (30 - availability_30)) AS BIGINT) AS rev
  FROM dim_listing
  GROUP BY property_type, room_type, accommodates, month_year
) g
