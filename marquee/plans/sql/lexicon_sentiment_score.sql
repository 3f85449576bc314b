WITH tags AS (
  SELECT user_id, movie_id, tag, make_timestamp("timestamp" * 1000000) AS "timestamp"
  FROM (SELECT user_id, movie_id, lower(regexp_replace(tag, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS tag, "timestamp" FROM film_tags)
  WHERE tag IS NOT NULL AND length(tag) > 0
), lex AS (
  SELECT map_from_entries(list(struct_pack(k := token, v := mean_valence))) AS m FROM valence_lexicon
), toks AS (
  SELECT s.*, list_filter(list_transform(list_filter(string_split_regex(s.tag, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda p: length(p) > 0),
           lambda p: CASE WHEN lex.m[p] IS NOT NULL THEN p ELSE regexp_replace(p, '^[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]+|[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]+$', '', 'g') END),
           lambda p: length(p) > 0) AS tk
  FROM tags s, lex
), summed AS (
  SELECT toks.* EXCLUDE (tk), coalesce(list_sum(list_transform(tk, lambda t, i:
           coalesce(lex.m[t], 0.0) * CASE WHEN i > 1 AND list_contains(['not', 'never', 'no', 'isn''t', 'wasn''t',
             'aren''t', 'don''t', 'doesn''t', 'didn''t'], tk[i - 1]) THEN -0.74 ELSE 1.0 END)), 0.0) AS x
  FROM toks, lex
), scored AS (
  SELECT * EXCLUDE (x), x / sqrt(x * x + 15) AS compound FROM summed
), labelled AS (
  SELECT *, CASE WHEN compound >= 0.05 THEN 'positive' WHEN compound <= -0.05 THEN 'negative' ELSE 'neutral' END AS sentiment
  FROM scored
)
SELECT user_id, movie_id, tag, "timestamp", compound FROM scored
