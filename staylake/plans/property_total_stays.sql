-- Property stays: listing rows and booked nights of active rows.
SELECT property_type, room_type, accommodates, month_year, count(*) AS total_listings,
  CAST(sum(CASE WHEN has_availability = 't' THEN 30 - availability_30 END) AS BIGINT) AS total_number_of_stays
FROM dim_listing
GROUP BY property_type, room_type, accommodates, month_year
