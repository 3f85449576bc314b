SELECT user_id, movie_id,
       arg_max_null(rating, seq) AS rating,
       make_timestamp(arg_max_null("timestamp", seq) * 1000000) AS "timestamp",
       max(seq) AS seq
FROM half_ratings
WHERE rating BETWEEN 0.5 AND 5.0
GROUP BY user_id, movie_id
