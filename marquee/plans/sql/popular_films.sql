WITH clean AS (
  SELECT user_id, movie_id, arg_max_null(rating, seq) AS rating
  FROM star_ratings
  WHERE rating BETWEEN 1 AND 5
    AND user_id IN (SELECT user_id FROM raters)
    AND movie_id IN (SELECT movie_id FROM films)
  GROUP BY user_id, movie_id
), stats AS (
  SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating
  FROM clean GROUP BY movie_id
), top AS (
  SELECT *, row_number() OVER (ORDER BY n_ratings DESC, mean_rating DESC, movie_id) AS rnk
  FROM stats
)
SELECT CAST(rnk AS INTEGER) AS rank, t.movie_id,
       coalesce(regexp_replace(regexp_replace(f.title, '\((\d{4})\)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', ''), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '?') AS title,
       CAST(CASE WHEN regexp_matches(f.title, '\((\d{4})\)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')
            THEN regexp_extract(f.title, '\((\d{4})\)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1) END AS SMALLINT) AS year,
       n_ratings, round_even(mean_rating, 2) AS predicted_rating
FROM top t LEFT JOIN films f ON f.movie_id = t.movie_id
WHERE rnk <= 10
