-- Reference result of view_dim_actors, appended to warehouse_base.sql.
SELECT name AS actor_name, md5(name) AS actor_id, count(DISTINCT movie_id) AS num_movies, max(_load_id) AS _load_id
FROM links WHERE kind = 'cast' AND name <> '' GROUP BY name
ORDER BY actor_name
