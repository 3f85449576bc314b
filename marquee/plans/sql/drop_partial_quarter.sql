WITH clean AS (
  SELECT user_id, movie_id, arg_max_null(rating, seq) AS rating, arg_max_null("timestamp", seq) AS ts
  FROM half_ratings WHERE rating BETWEEN 0.5 AND 5.0 GROUP BY user_id, movie_id
), fg AS (
  SELECT DISTINCT movie_id, g AS genre FROM (
    SELECT movie_id, unnest(CASE WHEN genres IS NULL OR genres = '' OR genres = '(no genres listed)'
                                 THEN []::VARCHAR[] ELSE string_split(genres, '|') END) AS g
    FROM films) WHERE g <> ''
), counts AS (
  SELECT fg.genre,
         last_day(CAST(date_trunc('quarter', make_timestamp(c.ts * 1000000)) AS DATE) + INTERVAL 2 MONTH) AS period,
         count(*) AS n_ratings, avg(CAST(c.rating AS DOUBLE)) AS mean_rating
  FROM clean c JOIN fg ON fg.movie_id = c.movie_id
  WHERE c.ts IS NOT NULL
  GROUP BY 1, 2
), quarters AS (
  SELECT last_day(CAST(q AS DATE) + INTERVAL 2 MONTH) AS period
  FROM (SELECT unnest(generate_series(CAST(date_trunc('quarter', min(period)) AS TIMESTAMP),
                                      CAST(date_trunc('quarter', max(period)) AS TIMESTAMP), INTERVAL 3 MONTH)) AS q
        FROM counts)
), grid AS (
  SELECT g.genre, q.period, coalesce(c.n_ratings, 0) AS n_ratings, c.mean_rating
  FROM (SELECT DISTINCT genre FROM counts) g CROSS JOIN quarters q
  LEFT JOIN counts c ON c.genre = g.genre AND c.period = q.period
), latest AS (SELECT max(period) AS l FROM grid
), per_genre AS (
  SELECT genre, avg(n_ratings) FILTER (WHERE period < (SELECT l FROM latest)) AS prior,
         max(n_ratings) FILTER (WHERE period = (SELECT l FROM latest)) AS last_n
  FROM grid GROUP BY genre
), decision AS (
  SELECT (sum(CASE WHEN prior IS NOT NULL AND last_n < 0.5 * prior THEN 1 ELSE 0 END) * 1.0 / count(*)) > 0.5 AS drop_last
  FROM per_genre
), history AS (
  SELECT genre, period, n_ratings, mean_rating FROM grid
  WHERE NOT ((SELECT drop_last FROM decision) AND period = (SELECT l FROM latest))
)
SELECT genre, period, n_ratings, mean_rating FROM history
