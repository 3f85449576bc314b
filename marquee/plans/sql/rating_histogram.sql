WITH star AS (
  SELECT user_id, movie_id, arg_max_null(rating, seq) AS rating
  FROM star_ratings
  WHERE rating BETWEEN 1 AND 5
    AND user_id IN (SELECT user_id FROM raters)
    AND movie_id IN (SELECT movie_id FROM films)
  GROUP BY user_id, movie_id
), half AS (
  SELECT user_id, movie_id, arg_max_null(rating, seq) AS rating
  FROM half_ratings WHERE rating BETWEEN 0.5 AND 5.0
  GROUP BY user_id, movie_id
)
SELECT 'star' AS dataset, CAST(rating AS DOUBLE) AS rating, count(*) AS n FROM star GROUP BY rating
UNION ALL
SELECT 'half', CAST(rating AS DOUBLE), count(*) FROM half GROUP BY rating
