SELECT user_id, movie_id, rating, "timestamp", seq
FROM star_ratings
WHERE rating BETWEEN 1 AND 5
  AND user_id IN (SELECT user_id FROM raters)
  AND movie_id IN (SELECT movie_id FROM films)
