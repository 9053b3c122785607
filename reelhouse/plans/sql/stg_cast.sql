-- Reference result of stg_cast, appended to warehouse_base.sql.
SELECT movie_id, name AS person_name, 'actor' AS role_type, _load_id FROM links WHERE kind = 'cast'
