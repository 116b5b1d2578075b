-- Delivered listing lines after null tokens, with typed integer fields and the first field that fails typing.
WITH lines AS (
  SELECT * FROM listing_snapshots WHERE regexp_full_match(source_file, '.*[0-9]_[0-9]*.csv')
), cleaned AS (
  SELECT source_file,
    CASE WHEN listing_id IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE listing_id END AS listing_id,
    CASE WHEN scrape_id IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE scrape_id END AS scrape_id,
    CASE WHEN last_scraped IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE last_scraped END AS last_scraped,
    CASE WHEN host_id IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE host_id END AS host_id,
    CASE WHEN host_name IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE host_name END AS host_name,
    CASE WHEN host_since IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE host_since END AS host_since,
    CASE WHEN host_superhost IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE host_superhost END AS host_superhost,
    CASE WHEN host_neighbourhood IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE host_neighbourhood END AS host_neighbourhood,
    CASE WHEN listing_neighbourhood IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE listing_neighbourhood END AS listing_neighbourhood,
    CASE WHEN property_type IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE property_type END AS property_type,
    CASE WHEN room_type IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE room_type END AS room_type,
    CASE WHEN accommodates IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE accommodates END AS accommodates,
    CASE WHEN price IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE price END AS price,
    CASE WHEN has_availability IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE has_availability END AS has_availability,
    CASE WHEN availability_30 IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE availability_30 END AS availability_30,
    CASE WHEN number_of_reviews IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE number_of_reviews END AS number_of_reviews,
    CASE WHEN review_scores_rating IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE review_scores_rating END AS review_scores_rating,
    CASE WHEN review_scores_accuracy IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE review_scores_accuracy END AS review_scores_accuracy,
    CASE WHEN review_scores_cleanliness IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE review_scores_cleanliness END AS review_scores_cleanliness,
    CASE WHEN review_scores_checkin IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE review_scores_checkin END AS review_scores_checkin,
    CASE WHEN review_scores_communication IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE review_scores_communication END AS review_scores_communication,
    CASE WHEN review_scores_value IN ('', '\N', 'NULL', 'NUL') THEN NULL ELSE review_scores_value END AS review_scores_value
  FROM lines
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(accommodates, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(round(try_cast(accommodates AS DECIMAL(38,10)), 0) AS BIGINT) END AS t_accommodates,
    CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(round(try_cast(price AS DECIMAL(38,10)), 0) AS BIGINT) END AS t_price,
    CASE WHEN regexp_full_match(availability_30, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(round(try_cast(availability_30 AS DECIMAL(38,10)), 0) AS BIGINT) END AS t_availability_30,
    CASE WHEN regexp_full_match(number_of_reviews, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(round(try_cast(number_of_reviews AS DECIMAL(38,10)), 0) AS BIGINT) END AS t_number_of_reviews,
    CASE WHEN regexp_full_match(review_scores_rating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(round(try_cast(review_scores_rating AS DECIMAL(38,10)), 0) AS BIGINT) END AS t_review_scores_rating,
    CASE WHEN regexp_full_match(review_scores_accuracy, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(round(try_cast(review_scores_accuracy AS DECIMAL(38,10)), 0) AS BIGINT) END AS t_review_scores_accuracy,
    CASE WHEN regexp_full_match(review_scores_cleanliness, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(round(try_cast(review_scores_cleanliness AS DECIMAL(38,10)), 0) AS BIGINT) END AS t_review_scores_cleanliness,
    CASE WHEN regexp_full_match(review_scores_checkin, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(round(try_cast(review_scores_checkin AS DECIMAL(38,10)), 0) AS BIGINT) END AS t_review_scores_checkin,
    CASE WHEN regexp_full_match(review_scores_communication, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(round(try_cast(review_scores_communication AS DECIMAL(38,10)), 0) AS BIGINT) END AS t_review_scores_communication,
    CASE WHEN regexp_full_match(review_scores_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(round(try_cast(review_scores_value AS DECIMAL(38,10)), 0) AS BIGINT) END AS t_review_scores_value,
    CASE WHEN regexp_full_match(host_since, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(host_since, '%d/%m/%Y') END AS t_host_since
  FROM cleaned
)
SELECT *, substr(source_file, 6, 7) AS month_year,
  CASE WHEN (host_since IS NOT NULL AND t_host_since IS NULL) THEN 'host_since' WHEN (host_superhost IS NOT NULL AND length(host_superhost) > 1) THEN 'host_superhost' WHEN (accommodates IS NOT NULL AND t_accommodates IS NULL) THEN 'accommodates' WHEN (price IS NOT NULL AND t_price IS NULL) THEN 'price' WHEN (has_availability IS NOT NULL AND length(has_availability) > 1) THEN 'has_availability' WHEN (availability_30 IS NOT NULL AND t_availability_30 IS NULL) THEN 'availability_30' WHEN (number_of_reviews IS NOT NULL AND t_number_of_reviews IS NULL) THEN 'number_of_reviews' WHEN (review_scores_rating IS NOT NULL AND t_review_scores_rating IS NULL) THEN 'review_scores_rating' WHEN (review_scores_accuracy IS NOT NULL AND t_review_scores_accuracy IS NULL) THEN 'review_scores_accuracy' WHEN (review_scores_cleanliness IS NOT NULL AND t_review_scores_cleanliness IS NULL) THEN 'review_scores_cleanliness' WHEN (review_scores_checkin IS NOT NULL AND t_review_scores_checkin IS NULL) THEN 'review_scores_checkin' WHEN (review_scores_communication IS NOT NULL AND t_review_scores_communication IS NULL) THEN 'review_scores_communication' WHEN (review_scores_value IS NOT NULL AND t_review_scores_value IS NULL) THEN 'review_scores_value' END AS reason,
  CASE WHEN (host_since IS NOT NULL AND t_host_since IS NULL) THEN host_since WHEN (host_superhost IS NOT NULL AND length(host_superhost) > 1) THEN host_superhost WHEN (accommodates IS NOT NULL AND t_accommodates IS NULL) THEN accommodates WHEN (price IS NOT NULL AND t_price IS NULL) THEN price WHEN (has_availability IS NOT NULL AND length(has_availability) > 1) THEN has_availability WHEN (availability_30 IS NOT NULL AND t_availability_30 IS NULL) THEN availability_30 WHEN (number_of_reviews IS NOT NULL AND t_number_of_reviews IS NULL) THEN number_of_reviews WHEN (review_scores_rating IS NOT NULL AND t_review_scores_rating IS NULL) THEN review_scores_rating WHEN (review_scores_accuracy IS NOT NULL AND t_review_scores_accuracy IS NULL) THEN review_scores_accuracy WHEN (review_scores_cleanliness IS NOT NULL AND t_review_scores_cleanliness IS NULL) THEN review_scores_cleanliness WHEN (review_scores_checkin IS NOT NULL AND t_review_scores_checkin IS NULL) THEN review_scores_checkin WHEN (review_scores_communication IS NOT NULL AND t_review_scores_communication IS NULL) THEN review_scores_communication WHEN (review_scores_value IS NOT NULL AND t_review_scores_value IS NULL) THEN review_scores_value END AS raw_value
FROM typed
