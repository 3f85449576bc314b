SELECT user_id, movie_id, tag, make_timestamp("timestamp" * 1000000) AS "timestamp"
FROM (
  SELECT user_id, movie_id, lower(regexp_replace(tag, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS tag, "timestamp"
  FROM film_tags
) t
WHERE tag IS NOT NULL AND length(tag) > 0
