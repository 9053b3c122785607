-- Reference result of stg_languages, appended to warehouse_base.sql.
SELECT movie_id, name AS language_name, _load_id FROM links WHERE kind = 'languages'
