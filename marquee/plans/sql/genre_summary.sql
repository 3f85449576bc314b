WITH clean AS (
  SELECT user_id, movie_id, arg_max_null(rating, seq) AS rating
  FROM star_ratings
  WHERE rating BETWEEN 1 AND 5
    AND user_id IN (SELECT user_id FROM raters)
    AND movie_id IN (SELECT movie_id FROM films)
  GROUP BY user_id, movie_id
), vocab(genre) AS (
  VALUES ('Action'), ('Adventure'), ('Animation'), ('Children''s'), ('Comedy'), ('Crime'),
         ('Documentary'), ('Drama'), ('Fantasy'), ('Film-Noir'), ('Horror'), ('Musical'),
         ('Mystery'), ('Romance'), ('Sci-Fi'), ('Thriller'), ('War'), ('Western')
), lists AS (
  SELECT movie_id,
         CASE WHEN genres IS NULL OR genres = '' OR genres = '(no genres listed)' THEN []
              ELSE string_split(genres, '|') END AS gl
  FROM films
), flagged AS (
  SELECT l.movie_id, v.genre FROM lists l JOIN vocab v ON list_contains(l.gl, v.genre)
)
SELECT v.genre,
       (SELECT count(*) FROM flagged f WHERE f.genre = v.genre) AS n_films,
       (SELECT avg(c.rating) FROM flagged f JOIN clean c ON c.movie_id = f.movie_id WHERE f.genre = v.genre) AS mean_rating
FROM vocab v
