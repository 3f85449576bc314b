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
), featured AS (SELECT DISTINCT user_id FROM per), totals AS (SELECT user_id, sum(n) AS total FROM per GROUP BY user_id
), demo AS (
  SELECT user_id,
         CAST(CASE age_code WHEN 1 THEN 15 WHEN 18 THEN 21 WHEN 25 THEN 30 WHEN 35 THEN 40
                            WHEN 45 THEN 47 WHEN 50 THEN 53 WHEN 56 THEN 60 END AS DOUBLE) AS age,
         CASE WHEN gender = 'F' THEN 1.0 ELSE 0.0 END AS fem,
         list_extract(['other', 'academic/educator', 'artist', 'clerical/admin', 'college/grad student', 'customer service', 'doctor/health care', 'executive/managerial', 'farmer', 'homemaker', 'K-12 student', 'lawyer', 'programmer', 'retired', 'sales/marketing', 'scientist', 'self-employed', 'technician/engineer', 'tradesman/craftsman', 'unemployed', 'writer'], CASE WHEN occupation_code BETWEEN 0 AND 20 THEN occupation_code + 1 END) AS occ
  FROM raters
), occs(o) AS (VALUES ('other'), ('academic/educator'), ('artist'), ('clerical/admin'), ('college/grad student'), ('customer service'), ('doctor/health care'), ('executive/managerial'), ('farmer'), ('homemaker'), ('K-12 student'), ('lawyer'), ('programmer'), ('retired'), ('sales/marketing'), ('scientist'), ('self-employed'), ('technician/engineer'), ('tradesman/craftsman'), ('unemployed'), ('writer')
), long AS (
  SELECT u.user_id, 'rmean_' || v.genre AS feature, coalesce(p.m, 0.0) AS x
  FROM featured u CROSS JOIN vocab v LEFT JOIN per p ON p.user_id = u.user_id AND p.genre = v.genre
  UNION ALL
  SELECT u.user_id, 'rshare_' || v.genre, coalesce(p.n, 0) * 1.0 / t.total
  FROM featured u CROSS JOIN vocab v LEFT JOIN per p ON p.user_id = u.user_id AND p.genre = v.genre
  JOIN totals t ON t.user_id = u.user_id
  UNION ALL
  SELECT u.user_id, 'age_midpoint', coalesce(d.age, 0.0) FROM featured u LEFT JOIN demo d ON d.user_id = u.user_id
  UNION ALL
  SELECT u.user_id, 'is_female', coalesce(d.fem, 0.0) FROM featured u LEFT JOIN demo d ON d.user_id = u.user_id
  UNION ALL
  SELECT u.user_id, 'occ_' || o.o, CASE WHEN d.occ = o.o THEN 1.0 ELSE 0.0 END
  FROM featured u CROSS JOIN occs o LEFT JOIN demo d ON d.user_id = u.user_id
), moments AS (
  SELECT feature, avg(x) AS mu, stddev_pop(x) AS sd, var_samp(x) AS vs, var_pop(x) AS vp FROM long GROUP BY feature
)
SELECT feature, mu AS mean FROM moments
