-- Reference result of box_office_cube without its revenue, whose last digits depend on the order of addition; appended to warehouse_base.sql.
, sold AS (
    SELECT p.movie_id, p.release_year, p.revenue,
           list_filter(list_distinct(list_transform(string_split(coalesce(s.genres, ''), ','), lambda x: trim(x, ' '))), lambda x: x <> '') AS g,
           list_filter(list_distinct(list_transform(string_split(coalesce(s.production_countries, ''), ','), lambda x: trim(x, ' '))), lambda x: x <> '') AS c
    FROM performance p JOIN stg_movies s ON s.id = p.movie_id WHERE p.movie_valid_to IS NULL
), filled AS (
    SELECT movie_id, release_year, revenue, CASE WHEN len(g) = 0 THEN [NULL] ELSE g END AS g, CASE WHEN len(c) = 0 THEN [NULL] ELSE c END AS c FROM sold
), by_genre AS (
    SELECT movie_id, release_year, CAST(revenue AS DOUBLE) / (len(g) * len(c)) AS part, unnest(g) AS genre_name, c FROM filled
), pairs AS (
    SELECT movie_id, release_year, part, genre_name, unnest(c) AS country_name FROM by_genre
)
SELECT release_year, genre_name, country_name, grouping(release_year) = 1 AS all_years, grouping(genre_name) = 1 AS all_genres,
       grouping(country_name) = 1 AS all_countries, count(DISTINCT movie_id) AS movies
FROM pairs GROUP BY CUBE (release_year, genre_name, country_name)
