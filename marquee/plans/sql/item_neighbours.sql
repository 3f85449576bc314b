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
), test AS (
  SELECT user_id, movie_id, rating FROM ordered WHERE rn > floor(n * 0.8)
), users AS (
  SELECT user_id, avg(rating) AS m_u, sum(rating) AS s_u, count(*) AS n_u FROM train GROUP BY user_id
), known_films AS (SELECT DISTINCT movie_id FROM train
), mu AS (SELECT avg(rating) AS mu FROM train
), centred AS (
  SELECT t.user_id, t.movie_id, t.rating, t.rating - u.m_u AS c, t.rating * u.n_u <> u.s_u AS evidence
  FROM train t JOIN users u ON u.user_id = t.user_id
), sims AS (
  SELECT 'cosine' AS mode, a.movie_id AS i, b.movie_id AS j, sum(a.rating * b.rating) AS dot
  FROM train a JOIN train b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 2, 3
  UNION ALL
  SELECT 'pearson', a.movie_id, b.movie_id, sum(a.c * b.c)
  FROM centred a JOIN centred b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 2, 3
), norms AS (
  SELECT 'cosine' AS mode, movie_id, sqrt(sum(rating * rating)) AS nrm FROM train GROUP BY movie_id
  UNION ALL
  SELECT 'pearson', movie_id, sqrt(sum(c * c)) FROM centred GROUP BY movie_id
), sim AS (
  SELECT s.mode, s.i, s.j, CASE WHEN ni.nrm * nj.nrm > 0 THEN s.dot / (ni.nrm * nj.nrm) ELSE 0.0 END AS sim
  FROM sims s JOIN norms ni ON ni.mode = s.mode AND ni.movie_id = s.i JOIN norms nj ON nj.mode = s.mode AND nj.movie_id = s.j
), ranked AS (
  SELECT m.mode, a.movie_id AS i, b.movie_id AS j, coalesce(sim.sim, 0.0) AS sim,
         row_number() OVER (PARTITION BY m.mode, a.movie_id ORDER BY coalesce(sim.sim, 0.0) DESC, b.movie_id) AS r,
         count(*) OVER (PARTITION BY m.mode, a.movie_id) AS n_films
  FROM (VALUES ('cosine'), ('pearson')) m(mode) CROSS JOIN known_films a CROSS JOIN known_films b
  LEFT JOIN sim ON sim.mode = m.mode AND sim.i = a.movie_id AND sim.j = b.movie_id
), edges AS (
  SELECT mode, i, j, sim FROM ranked WHERE (r <= 30 OR n_films - 1 <= 30) AND sim <> 0
)
SELECT mode, i AS movie_id, j AS neighbour_id, sim FROM edges
