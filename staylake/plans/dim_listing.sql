-- Listing dimension: twelve staged columns, neighbourhood lower-cased.
SELECT listing_id, host_id, lower(listing_neighbourhood) AS listing_neighbourhood, property_type, room_type,
  accommodates, price, has_availability, availability_30, number_of_reviews, review_scores_rating, month_year
FROM stage_listings
