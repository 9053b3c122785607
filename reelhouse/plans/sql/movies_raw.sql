-- Reference result of movies_raw, appended to warehouse_base.sql.
SELECT * FROM movies_raw
