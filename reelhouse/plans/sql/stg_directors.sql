-- Reference result of stg_directors, appended to warehouse_base.sql.
SELECT movie_id, name AS person_name, _load_id FROM links WHERE kind = 'directors'
