-- Reference result of stg_countries, appended to warehouse_base.sql.
SELECT movie_id, name AS country_name, _load_id FROM links WHERE kind = 'countries'
