WITH tags AS (
  SELECT user_id, movie_id, tag, make_timestamp("timestamp" * 1000000) AS "timestamp"
  FROM (SELECT user_id, movie_id, lower(regexp_replace(tag, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS tag, "timestamp" FROM film_tags)
  WHERE tag IS NOT NULL AND length(tag) > 0
), words AS (
  SELECT list(DISTINCT token) AS w FROM pos_lexicon WHERE pos IN ('JJ', 'JJR', 'JJS', 'RB', 'RBR', 'RBS')
), opinion AS (
  SELECT t.* FROM tags t, words
  WHERE len(list_intersect(
    list_filter(list_transform(list_filter(string_split_regex(t.tag, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda p: length(p) > 0),
                               lambda p: regexp_replace(p, '^[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]+|[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]+$', '', 'g')), lambda p: length(p) > 0),
    words.w)) > 0
)
SELECT user_id, movie_id, tag, "timestamp" FROM opinion
