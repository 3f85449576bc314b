SELECT 'star' AS dataset, user_id, movie_id, CAST(rating AS DOUBLE) AS rating, "timestamp", seq
FROM star_ratings WHERE rating BETWEEN 1 AND 5
UNION ALL
SELECT 'half', user_id, movie_id, CAST(rating AS DOUBLE), "timestamp", seq
FROM half_ratings WHERE rating BETWEEN 0.5 AND 5.0
