-- Staged listing rows: the lines that type cleanly.
SELECT listing_id, host_id, host_name, host_since, host_superhost, host_neighbourhood, listing_neighbourhood, property_type, room_type, t_accommodates AS accommodates, t_price AS price, has_availability, t_availability_30 AS availability_30, t_number_of_reviews AS number_of_reviews, t_review_scores_rating AS review_scores_rating, t_review_scores_accuracy AS review_scores_accuracy, t_review_scores_cleanliness AS review_scores_cleanliness, t_review_scores_checkin AS review_scores_checkin, t_review_scores_communication AS review_scores_communication, t_review_scores_value AS review_scores_value, month_year
FROM typed_listing_rows
WHERE reason IS NULL
