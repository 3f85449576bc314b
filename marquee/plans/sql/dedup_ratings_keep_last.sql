WITH valid AS (
  SELECT 'star' AS dataset, user_id, movie_id, CAST(rating AS DOUBLE) AS rating, "timestamp", seq
  FROM star_ratings
  WHERE rating BETWEEN 1 AND 5
    AND user_id IN (SELECT user_id FROM raters)
    AND movie_id IN (SELECT movie_id FROM films)
  UNION ALL
  SELECT 'half', user_id, movie_id, CAST(rating AS DOUBLE), "timestamp", seq
  FROM half_ratings WHERE rating BETWEEN 0.5 AND 5.0
)
SELECT dataset, user_id, movie_id, arg_max_null(rating, seq) AS rating,
       arg_max_null("timestamp", seq) AS "timestamp", max(seq) AS seq
FROM valid GROUP BY dataset, user_id, movie_id
