-- Reference result of directors_snapshot, appended to warehouse_base.sql.
SELECT name AS director_name, name_id AS director_id, valid_from, valid_to
FROM name_history WHERE kind = 'directors'
