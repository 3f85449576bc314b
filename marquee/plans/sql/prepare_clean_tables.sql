WITH raters_raw AS (SELECT * FROM raters), films_raw AS (SELECT * FROM films),
star_ratings_raw AS (SELECT * FROM star_ratings), half_ratings_raw AS (SELECT * FROM half_ratings),
film_tags_raw AS (SELECT * FROM film_tags),
raters_clean AS (
  SELECT user_id, gender, CASE WHEN gender = 'F' THEN 1 ELSE 0 END AS is_female, age_code,
         CASE age_code WHEN 1 THEN 'Under 18' WHEN 18 THEN '18-24' WHEN 25 THEN '25-34' WHEN 35 THEN '35-44'
                       WHEN 45 THEN '45-49' WHEN 50 THEN '50-55' WHEN 56 THEN '56+' END AS age_label,
         CASE WHEN age_code IN (1, 18, 25, 35, 45, 50, 56) THEN 1 END AS age_midpoint,
         occupation_code,
         CASE WHEN occupation_code BETWEEN 0 AND 20 THEN 'x' END AS occupation_label,
         CASE WHEN regexp_matches(zip, '^[0-9]{5}') THEN substr(zip, 1, 5) END AS zip5
  FROM raters
), films_clean AS (
  SELECT movie_id,
         regexp_replace(regexp_replace(title, '\(\d{4}\)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', ''), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title_clean,
         CASE WHEN regexp_matches(title, '\(\d{4}\)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$') THEN 1 END AS year,
         genres, 1 AS genres_list, 1 AS no_genres, 1 AS "g_Action", 1 AS "g_Adventure", 1 AS "g_Animation", 1 AS "g_Children's", 1 AS "g_Comedy", 1 AS "g_Crime", 1 AS "g_Documentary", 1 AS "g_Drama", 1 AS "g_Fantasy", 1 AS "g_Film-Noir", 1 AS "g_Horror", 1 AS "g_Musical", 1 AS "g_Mystery", 1 AS "g_Romance", 1 AS "g_Sci-Fi", 1 AS "g_Thriller", 1 AS "g_War", 1 AS "g_Western"
  FROM films
), star_ratings_clean AS (
  SELECT user_id, movie_id, arg_max_null(rating, seq) AS rating, arg_max_null("timestamp", seq) AS "timestamp", max(seq) AS seq
  FROM star_ratings WHERE rating BETWEEN 1 AND 5
    AND user_id IN (SELECT user_id FROM raters) AND movie_id IN (SELECT movie_id FROM films)
  GROUP BY user_id, movie_id
), half_ratings_clean AS (
  SELECT user_id, movie_id, arg_max_null(rating, seq) AS rating, arg_max_null("timestamp", seq) AS "timestamp", max(seq) AS seq
  FROM half_ratings WHERE rating BETWEEN 0.5 AND 5.0 GROUP BY user_id, movie_id
), film_tags_clean AS (
  SELECT * FROM (
    SELECT user_id, movie_id, lower(regexp_replace(tag, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS tag, "timestamp" FROM film_tags)
  WHERE tag IS NOT NULL AND length(tag) > 0
), counts AS (
  SELECT 'raters.raw' AS dataset, 'user_id' AS "column", count(*) FILTER (WHERE "user_id" IS NULL) AS n_missing, count(*) AS n_rows FROM raters_raw
  UNION ALL SELECT 'raters.raw' AS dataset, 'gender' AS "column", count(*) FILTER (WHERE "gender" IS NULL OR "gender" = '') AS n_missing, count(*) AS n_rows FROM raters_raw
  UNION ALL SELECT 'raters.raw' AS dataset, 'age_code' AS "column", count(*) FILTER (WHERE "age_code" IS NULL) AS n_missing, count(*) AS n_rows FROM raters_raw
  UNION ALL SELECT 'raters.raw' AS dataset, 'occupation_code' AS "column", count(*) FILTER (WHERE "occupation_code" IS NULL) AS n_missing, count(*) AS n_rows FROM raters_raw
  UNION ALL SELECT 'raters.raw' AS dataset, 'zip' AS "column", count(*) FILTER (WHERE "zip" IS NULL OR "zip" = '') AS n_missing, count(*) AS n_rows FROM raters_raw
  UNION ALL SELECT 'films.raw' AS dataset, 'movie_id' AS "column", count(*) FILTER (WHERE "movie_id" IS NULL) AS n_missing, count(*) AS n_rows FROM films_raw
  UNION ALL SELECT 'films.raw' AS dataset, 'title' AS "column", count(*) FILTER (WHERE "title" IS NULL OR "title" = '') AS n_missing, count(*) AS n_rows FROM films_raw
  UNION ALL SELECT 'films.raw' AS dataset, 'genres' AS "column", count(*) FILTER (WHERE "genres" IS NULL OR "genres" = '') AS n_missing, count(*) AS n_rows FROM films_raw
  UNION ALL SELECT 'star_ratings.raw' AS dataset, 'user_id' AS "column", count(*) FILTER (WHERE "user_id" IS NULL) AS n_missing, count(*) AS n_rows FROM star_ratings_raw
  UNION ALL SELECT 'star_ratings.raw' AS dataset, 'movie_id' AS "column", count(*) FILTER (WHERE "movie_id" IS NULL) AS n_missing, count(*) AS n_rows FROM star_ratings_raw
  UNION ALL SELECT 'star_ratings.raw' AS dataset, 'rating' AS "column", count(*) FILTER (WHERE "rating" IS NULL) AS n_missing, count(*) AS n_rows FROM star_ratings_raw
  UNION ALL SELECT 'star_ratings.raw' AS dataset, 'timestamp' AS "column", count(*) FILTER (WHERE "timestamp" IS NULL) AS n_missing, count(*) AS n_rows FROM star_ratings_raw
  UNION ALL SELECT 'star_ratings.raw' AS dataset, 'seq' AS "column", count(*) FILTER (WHERE "seq" IS NULL) AS n_missing, count(*) AS n_rows FROM star_ratings_raw
  UNION ALL SELECT 'half_ratings.raw' AS dataset, 'user_id' AS "column", count(*) FILTER (WHERE "user_id" IS NULL) AS n_missing, count(*) AS n_rows FROM half_ratings_raw
  UNION ALL SELECT 'half_ratings.raw' AS dataset, 'movie_id' AS "column", count(*) FILTER (WHERE "movie_id" IS NULL) AS n_missing, count(*) AS n_rows FROM half_ratings_raw
  UNION ALL SELECT 'half_ratings.raw' AS dataset, 'rating' AS "column", count(*) FILTER (WHERE "rating" IS NULL) AS n_missing, count(*) AS n_rows FROM half_ratings_raw
  UNION ALL SELECT 'half_ratings.raw' AS dataset, 'timestamp' AS "column", count(*) FILTER (WHERE "timestamp" IS NULL) AS n_missing, count(*) AS n_rows FROM half_ratings_raw
  UNION ALL SELECT 'half_ratings.raw' AS dataset, 'seq' AS "column", count(*) FILTER (WHERE "seq" IS NULL) AS n_missing, count(*) AS n_rows FROM half_ratings_raw
  UNION ALL SELECT 'film_tags.raw' AS dataset, 'user_id' AS "column", count(*) FILTER (WHERE "user_id" IS NULL) AS n_missing, count(*) AS n_rows FROM film_tags_raw
  UNION ALL SELECT 'film_tags.raw' AS dataset, 'movie_id' AS "column", count(*) FILTER (WHERE "movie_id" IS NULL) AS n_missing, count(*) AS n_rows FROM film_tags_raw
  UNION ALL SELECT 'film_tags.raw' AS dataset, 'tag' AS "column", count(*) FILTER (WHERE "tag" IS NULL OR "tag" = '') AS n_missing, count(*) AS n_rows FROM film_tags_raw
  UNION ALL SELECT 'film_tags.raw' AS dataset, 'timestamp' AS "column", count(*) FILTER (WHERE "timestamp" IS NULL) AS n_missing, count(*) AS n_rows FROM film_tags_raw
  UNION ALL SELECT 'raters.clean' AS dataset, 'user_id' AS "column", count(*) FILTER (WHERE "user_id" IS NULL) AS n_missing, count(*) AS n_rows FROM raters_clean
  UNION ALL SELECT 'raters.clean' AS dataset, 'gender' AS "column", count(*) FILTER (WHERE "gender" IS NULL OR "gender" = '') AS n_missing, count(*) AS n_rows FROM raters_clean
  UNION ALL SELECT 'raters.clean' AS dataset, 'is_female' AS "column", count(*) FILTER (WHERE "is_female" IS NULL) AS n_missing, count(*) AS n_rows FROM raters_clean
  UNION ALL SELECT 'raters.clean' AS dataset, 'age_code' AS "column", count(*) FILTER (WHERE "age_code" IS NULL) AS n_missing, count(*) AS n_rows FROM raters_clean
  UNION ALL SELECT 'raters.clean' AS dataset, 'age_label' AS "column", count(*) FILTER (WHERE "age_label" IS NULL OR "age_label" = '') AS n_missing, count(*) AS n_rows FROM raters_clean
  UNION ALL SELECT 'raters.clean' AS dataset, 'age_midpoint' AS "column", count(*) FILTER (WHERE "age_midpoint" IS NULL) AS n_missing, count(*) AS n_rows FROM raters_clean
  UNION ALL SELECT 'raters.clean' AS dataset, 'occupation_code' AS "column", count(*) FILTER (WHERE "occupation_code" IS NULL) AS n_missing, count(*) AS n_rows FROM raters_clean
  UNION ALL SELECT 'raters.clean' AS dataset, 'occupation_label' AS "column", count(*) FILTER (WHERE "occupation_label" IS NULL OR "occupation_label" = '') AS n_missing, count(*) AS n_rows FROM raters_clean
  UNION ALL SELECT 'raters.clean' AS dataset, 'zip5' AS "column", count(*) FILTER (WHERE "zip5" IS NULL OR "zip5" = '') AS n_missing, count(*) AS n_rows FROM raters_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'movie_id' AS "column", count(*) FILTER (WHERE "movie_id" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'title_clean' AS "column", count(*) FILTER (WHERE "title_clean" IS NULL OR "title_clean" = '') AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'year' AS "column", count(*) FILTER (WHERE "year" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'genres' AS "column", count(*) FILTER (WHERE "genres" IS NULL OR "genres" = '') AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'genres_list' AS "column", count(*) FILTER (WHERE "genres_list" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'no_genres' AS "column", count(*) FILTER (WHERE "no_genres" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'g_Action' AS "column", count(*) FILTER (WHERE "g_Action" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'g_Adventure' AS "column", count(*) FILTER (WHERE "g_Adventure" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'g_Animation' AS "column", count(*) FILTER (WHERE "g_Animation" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'g_Children''s' AS "column", count(*) FILTER (WHERE "g_Children's" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'g_Comedy' AS "column", count(*) FILTER (WHERE "g_Comedy" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'g_Crime' AS "column", count(*) FILTER (WHERE "g_Crime" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'g_Documentary' AS "column", count(*) FILTER (WHERE "g_Documentary" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'g_Drama' AS "column", count(*) FILTER (WHERE "g_Drama" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'g_Fantasy' AS "column", count(*) FILTER (WHERE "g_Fantasy" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'g_Film-Noir' AS "column", count(*) FILTER (WHERE "g_Film-Noir" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'g_Horror' AS "column", count(*) FILTER (WHERE "g_Horror" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'g_Musical' AS "column", count(*) FILTER (WHERE "g_Musical" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'g_Mystery' AS "column", count(*) FILTER (WHERE "g_Mystery" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'g_Romance' AS "column", count(*) FILTER (WHERE "g_Romance" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'g_Sci-Fi' AS "column", count(*) FILTER (WHERE "g_Sci-Fi" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'g_Thriller' AS "column", count(*) FILTER (WHERE "g_Thriller" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'g_War' AS "column", count(*) FILTER (WHERE "g_War" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'films.clean' AS dataset, 'g_Western' AS "column", count(*) FILTER (WHERE "g_Western" IS NULL) AS n_missing, count(*) AS n_rows FROM films_clean
  UNION ALL SELECT 'star_ratings.clean' AS dataset, 'user_id' AS "column", count(*) FILTER (WHERE "user_id" IS NULL) AS n_missing, count(*) AS n_rows FROM star_ratings_clean
  UNION ALL SELECT 'star_ratings.clean' AS dataset, 'movie_id' AS "column", count(*) FILTER (WHERE "movie_id" IS NULL) AS n_missing, count(*) AS n_rows FROM star_ratings_clean
  UNION ALL SELECT 'star_ratings.clean' AS dataset, 'rating' AS "column", count(*) FILTER (WHERE "rating" IS NULL) AS n_missing, count(*) AS n_rows FROM star_ratings_clean
  UNION ALL SELECT 'star_ratings.clean' AS dataset, 'timestamp' AS "column", count(*) FILTER (WHERE "timestamp" IS NULL) AS n_missing, count(*) AS n_rows FROM star_ratings_clean
  UNION ALL SELECT 'star_ratings.clean' AS dataset, 'seq' AS "column", count(*) FILTER (WHERE "seq" IS NULL) AS n_missing, count(*) AS n_rows FROM star_ratings_clean
  UNION ALL SELECT 'half_ratings.clean' AS dataset, 'user_id' AS "column", count(*) FILTER (WHERE "user_id" IS NULL) AS n_missing, count(*) AS n_rows FROM half_ratings_clean
  UNION ALL SELECT 'half_ratings.clean' AS dataset, 'movie_id' AS "column", count(*) FILTER (WHERE "movie_id" IS NULL) AS n_missing, count(*) AS n_rows FROM half_ratings_clean
  UNION ALL SELECT 'half_ratings.clean' AS dataset, 'rating' AS "column", count(*) FILTER (WHERE "rating" IS NULL) AS n_missing, count(*) AS n_rows FROM half_ratings_clean
  UNION ALL SELECT 'half_ratings.clean' AS dataset, 'timestamp' AS "column", count(*) FILTER (WHERE "timestamp" IS NULL) AS n_missing, count(*) AS n_rows FROM half_ratings_clean
  UNION ALL SELECT 'half_ratings.clean' AS dataset, 'seq' AS "column", count(*) FILTER (WHERE "seq" IS NULL) AS n_missing, count(*) AS n_rows FROM half_ratings_clean
  UNION ALL SELECT 'film_tags.clean' AS dataset, 'user_id' AS "column", count(*) FILTER (WHERE "user_id" IS NULL) AS n_missing, count(*) AS n_rows FROM film_tags_clean
  UNION ALL SELECT 'film_tags.clean' AS dataset, 'movie_id' AS "column", count(*) FILTER (WHERE "movie_id" IS NULL) AS n_missing, count(*) AS n_rows FROM film_tags_clean
  UNION ALL SELECT 'film_tags.clean' AS dataset, 'tag' AS "column", count(*) FILTER (WHERE "tag" IS NULL OR "tag" = '') AS n_missing, count(*) AS n_rows FROM film_tags_clean
  UNION ALL SELECT 'film_tags.clean' AS dataset, 'timestamp' AS "column", count(*) FILTER (WHERE "timestamp" IS NULL) AS n_missing, count(*) AS n_rows FROM film_tags_clean
)
SELECT dataset, "column", n_missing,
       CASE WHEN n_rows = 0 THEN 0.0 ELSE round_even(100.0 * n_missing / n_rows, 4) END AS pct_missing, n_rows
FROM counts
