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
), centred AS (
  SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS c FROM train
), norms AS (
  SELECT movie_id, sqrt(sum(c * c)) AS nrm FROM centred GROUP BY movie_id
), pairs AS (
  SELECT a.movie_id AS i, b.movie_id AS j, sum(a.c * b.c) AS dot
  FROM centred a JOIN centred b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2
)
SELECT i AS movie_id, j AS neighbour_id,
       CASE WHEN ni.nrm * nj.nrm > 0 THEN dot / (ni.nrm * nj.nrm) ELSE 0.0 END AS sim
FROM pairs JOIN norms ni ON ni.movie_id = i JOIN norms nj ON nj.movie_id = j
