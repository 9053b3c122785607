-- Reference result of dim_directors, appended to warehouse_base.sql.
SELECT name AS director_name, md5(name) AS director_id, count(DISTINCT movie_id) AS num_movies, max(_load_id) AS _load_id
FROM links WHERE kind = 'directors' AND name <> '' GROUP BY name
