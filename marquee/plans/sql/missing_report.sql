WITH counts AS (
  SELECT 'raters' AS dataset, 'user_id' AS "column", count(*) FILTER (WHERE user_id IS NULL) AS n_missing, count(*) AS n_rows FROM raters
  UNION ALL SELECT 'raters', 'gender', count(*) FILTER (WHERE gender IS NULL OR gender = ''), count(*) FROM raters
  UNION ALL SELECT 'raters', 'age_code', count(*) FILTER (WHERE age_code IS NULL), count(*) FROM raters
  UNION ALL SELECT 'raters', 'occupation_code', count(*) FILTER (WHERE occupation_code IS NULL), count(*) FROM raters
  UNION ALL SELECT 'raters', 'zip', count(*) FILTER (WHERE zip IS NULL OR zip = ''), count(*) FROM raters
  UNION ALL SELECT 'films', 'movie_id', count(*) FILTER (WHERE movie_id IS NULL), count(*) FROM films
  UNION ALL SELECT 'films', 'title', count(*) FILTER (WHERE title IS NULL OR title = ''), count(*) FROM films
  UNION ALL SELECT 'films', 'genres', count(*) FILTER (WHERE genres IS NULL OR genres = ''), count(*) FROM films
  UNION ALL SELECT 'star_ratings', 'user_id', count(*) FILTER (WHERE user_id IS NULL), count(*) FROM star_ratings
  UNION ALL SELECT 'star_ratings', 'movie_id', count(*) FILTER (WHERE movie_id IS NULL), count(*) FROM star_ratings
  UNION ALL SELECT 'star_ratings', 'rating', count(*) FILTER (WHERE rating IS NULL), count(*) FROM star_ratings
  UNION ALL SELECT 'star_ratings', 'timestamp', count(*) FILTER (WHERE "timestamp" IS NULL), count(*) FROM star_ratings
  UNION ALL SELECT 'star_ratings', 'seq', count(*) FILTER (WHERE seq IS NULL), count(*) FROM star_ratings
  UNION ALL SELECT 'half_ratings', 'user_id', count(*) FILTER (WHERE user_id IS NULL), count(*) FROM half_ratings
  UNION ALL SELECT 'half_ratings', 'movie_id', count(*) FILTER (WHERE movie_id IS NULL), count(*) FROM half_ratings
  UNION ALL SELECT 'half_ratings', 'rating', count(*) FILTER (WHERE rating IS NULL), count(*) FROM half_ratings
  UNION ALL SELECT 'half_ratings', 'timestamp', count(*) FILTER (WHERE "timestamp" IS NULL), count(*) FROM half_ratings
  UNION ALL SELECT 'half_ratings', 'seq', count(*) FILTER (WHERE seq IS NULL), count(*) FROM half_ratings
  UNION ALL SELECT 'film_tags', 'user_id', count(*) FILTER (WHERE user_id IS NULL), count(*) FROM film_tags
  UNION ALL SELECT 'film_tags', 'movie_id', count(*) FILTER (WHERE movie_id IS NULL), count(*) FROM film_tags
  UNION ALL SELECT 'film_tags', 'tag', count(*) FILTER (WHERE tag IS NULL OR tag = ''), count(*) FROM film_tags
  UNION ALL SELECT 'film_tags', 'timestamp', count(*) FILTER (WHERE "timestamp" IS NULL), count(*) FROM film_tags
)
SELECT dataset, "column", n_missing,
       CASE WHEN n_rows = 0 THEN 0.0 ELSE round_even(100.0 * n_missing / n_rows, 4) END AS pct_missing,
       n_rows
FROM counts
