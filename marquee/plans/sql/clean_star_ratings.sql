SELECT user_id, movie_id,
       arg_max_null(rating, seq) AS rating,
       make_timestamp(arg_max_null("timestamp", seq) * 1000000) AS "timestamp",
       max(seq) AS seq
FROM star_ratings
WHERE rating BETWEEN 1 AND 5
  AND user_id IN (SELECT user_id FROM raters)
  AND movie_id IN (SELECT movie_id FROM films)
GROUP BY user_id, movie_id
