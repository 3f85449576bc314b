WITH star AS (
  SELECT count(*) AS rows_in,
         count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS ok,
         count(*) FILTER (WHERE rating BETWEEN 1 AND 5
                           AND user_id IN (SELECT user_id FROM raters)
                           AND movie_id IN (SELECT movie_id FROM films)) AS known
  FROM star_ratings
), star_out AS (
  SELECT count(*) AS n FROM (
    SELECT DISTINCT user_id, movie_id FROM star_ratings
    WHERE rating BETWEEN 1 AND 5
      AND user_id IN (SELECT user_id FROM raters)
      AND movie_id IN (SELECT movie_id FROM films))
), half_out AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT user_id, movie_id FROM half_ratings WHERE rating BETWEEN 0.5 AND 5.0)
), tags_out AS (
  SELECT count(*) AS n FROM film_tags
  WHERE length(lower(regexp_replace(tag, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) > 0
)
SELECT 'star' AS dataset, rows_in, ok AS rows_after_rating_filter, known AS rows_after_referential_filter,
       (SELECT n FROM star_out) AS rows_out, rows_in - ok AS dropped_bad_rating, ok - known AS dropped_orphans
FROM star
UNION ALL
SELECT 'half', (SELECT count(*) FROM half_ratings), NULL, NULL, (SELECT n FROM half_out), NULL, NULL
UNION ALL
SELECT 'tags', (SELECT count(*) FROM film_tags), NULL, NULL, (SELECT n FROM tags_out), NULL, NULL
