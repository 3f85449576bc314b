WITH clean AS (
  SELECT user_id, movie_id, arg_max_null(rating, seq) AS rating, arg_max_null("timestamp", seq) AS ts, max(seq) AS seq
  FROM star_ratings
  WHERE rating BETWEEN 1 AND 5
    AND user_id IN (SELECT user_id FROM raters)
    AND movie_id IN (SELECT movie_id FROM films)
  GROUP BY user_id, movie_id
), ordered AS (
  SELECT *, row_number() OVER (ORDER BY ts NULLS LAST, seq) AS rn, count(*) OVER () AS n FROM clean
), train AS (
  SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS rating FROM ordered WHERE rn <= floor(n * 0.8)
)
SELECT user_id, movie_id, sum(rating) AS rating FROM train GROUP BY user_id, movie_id
