-- Reference result of genres_snapshot, appended to warehouse_base.sql.
SELECT name AS genre_name, name_id AS genre_id, valid_from, valid_to
FROM name_history WHERE kind = 'genres'
