WITH clean AS (
  SELECT user_id, movie_id, arg_max_null(rating, seq) AS rating,
         make_timestamp(arg_max_null("timestamp", seq) * 1000000) AS "timestamp", max(seq) AS seq
  FROM star_ratings
  WHERE rating BETWEEN 1 AND 5
    AND user_id IN (SELECT user_id FROM raters)
    AND movie_id IN (SELECT movie_id FROM films)
  GROUP BY user_id, movie_id
), ordered AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp" NULLS LAST, seq) AS rn, count(*) OVER () AS n
  FROM clean
)
SELECT user_id, movie_id, rating, "timestamp", seq,
       CASE WHEN rn <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split
FROM ordered
