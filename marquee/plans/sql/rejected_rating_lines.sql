-- every rating line that cleaning leaves out, with the first reason that applies
WITH lines AS (
  SELECT 'star' AS dataset, user_id, movie_id, CAST(rating AS DOUBLE) AS rating, "timestamp", seq,
    CASE WHEN NOT coalesce(rating BETWEEN 1 AND 5, false) THEN 'bad_rating'
         WHEN user_id NOT IN (SELECT user_id FROM raters) OR movie_id NOT IN (SELECT movie_id FROM films) THEN 'orphan' END AS reason
  FROM star_ratings
  UNION ALL
  SELECT 'half', user_id, movie_id, CAST(rating AS DOUBLE), "timestamp", seq,
    CASE WHEN NOT coalesce(rating BETWEEN 0.5 AND 5, false) OR isnan(rating) THEN 'bad_rating' END
  FROM half_ratings
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, user_id, movie_id, reason IS NULL ORDER BY seq DESC) AS place,
    max(seq) OVER (PARTITION BY dataset, user_id, movie_id, reason IS NULL) AS latest
  FROM lines
)
SELECT dataset, user_id, movie_id, rating, "timestamp", seq,
  coalesce(reason, CASE WHEN seq < latest THEN 'superseded' ELSE 'copy' END) AS reason
FROM numbered WHERE reason IS NOT NULL OR place > 1
