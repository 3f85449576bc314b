WITH tags AS (
  SELECT movie_id, lower(regexp_replace(tag, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS tag
  FROM film_tags
), words AS (
  SELECT list(DISTINCT token) AS opinion FROM pos_lexicon WHERE pos IN ('JJ', 'JJR', 'JJS', 'RB', 'RBR', 'RBS')
), lex AS (
  SELECT map_from_entries(list(struct_pack(k := token, v := mean_valence))) AS m FROM valence_lexicon
), pieces AS (
  SELECT movie_id, list_filter(string_split_regex(tag, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda p: length(p) > 0) AS p
  FROM tags WHERE length(tag) > 0
), bare AS (
  SELECT movie_id, p, list_transform(p, lambda x: regexp_replace(x, '^[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]+|[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]+$', '', 'g')) AS b
  FROM pieces
), tokens AS (
  SELECT movie_id, list_filter(list_transform(p, lambda x, i: CASE WHEN lex.m[x] IS NOT NULL THEN x ELSE b[i] END), lambda x: length(x) > 0) AS t
  FROM bare, words, lex WHERE len(list_intersect(b, words.opinion)) > 0
), summed AS (
  SELECT movie_id, coalesce(list_sum(list_transform(t, lambda x, i: coalesce(lex.m[x], 0.0) * CASE WHEN i > 1 AND list_contains(
           ['not', 'never', 'no', 'isn''t', 'wasn''t', 'aren''t', 'don''t', 'doesn''t', 'didn''t'], t[i - 1]) THEN -0.74 ELSE 1.0 END)), 0.0) AS x
  FROM tokens, lex
), opinions AS (
  SELECT movie_id, count(*) FILTER (x / sqrt(x * x + 15) >= 0.05) AS n_positive, count(*) FILTER (x / sqrt(x * x + 15) <= -0.05) AS n_negative
  FROM summed GROUP BY movie_id
), kept AS (
  SELECT movie_id, arg_max_null(rating, seq) AS rating FROM half_ratings WHERE rating BETWEEN 0.5 AND 5.0 GROUP BY user_id, movie_id
), ratings AS (
  SELECT movie_id, count(*) AS n_ratings, avg(CAST(rating AS DOUBLE)) AS mean_rating FROM kept GROUP BY movie_id
), titles AS (
  SELECT movie_id, title AS full_title, regexp_matches(title, '\(\d{4}\)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$') AS dated
  FROM films
)
SELECT movie_id,
       regexp_replace(regexp_replace(full_title, '\(\d{4}\)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', ''), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title,
       CAST(CASE WHEN dated THEN regexp_extract(full_title, '\((\d{4})\)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1) END AS SMALLINT) AS year,
       coalesce(n_ratings, 0) AS n_ratings, mean_rating, coalesce(n_positive, 0) AS n_positive, coalesce(n_negative, 0) AS n_negative,
       n_positive / nullif(n_positive + n_negative, 0) AS positive_share
FROM titles LEFT JOIN ratings USING (movie_id) LEFT JOIN opinions USING (movie_id)
