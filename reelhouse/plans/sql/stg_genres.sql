-- Reference result of stg_genres, appended to warehouse_base.sql.
SELECT name AS genre_name, max(_load_id) AS _load_id FROM links WHERE kind = 'genres' GROUP BY name
