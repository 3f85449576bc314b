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
), vocab(genre) AS (
  VALUES ('Action'), ('Adventure'), ('Animation'), ('Children''s'), ('Comedy'), ('Crime'),
         ('Documentary'), ('Drama'), ('Fantasy'), ('Film-Noir'), ('Horror'), ('Musical'),
         ('Mystery'), ('Romance'), ('Sci-Fi'), ('Thriller'), ('War'), ('Western')
), flags AS (
  SELECT f.movie_id, v.genre FROM films f JOIN vocab v
    ON list_contains(CASE WHEN f.genres IS NULL OR f.genres = '' OR f.genres = '(no genres listed)' THEN []
                          ELSE string_split(f.genres, '|') END, v.genre)
), per AS (
  SELECT t.user_id, fl.genre, count(*) AS n, avg(t.rating) AS m
  FROM train t JOIN flags fl ON fl.movie_id = t.movie_id GROUP BY t.user_id, fl.genre
), featured AS (SELECT DISTINCT user_id FROM per), totals AS (SELECT user_id, sum(n) AS total FROM per GROUP BY user_id)
SELECT u.user_id, v.genre, coalesce(p.n, 0) * 1.0 / (CASE WHEN t.total = 0 THEN 1 ELSE t.total END) AS share
FROM featured u CROSS JOIN vocab v LEFT JOIN per p ON p.user_id = u.user_id AND p.genre = v.genre
JOIN totals t ON t.user_id = u.user_id
