-- Reference result of languages_snapshot, appended to warehouse_base.sql.
SELECT name AS language_name, name_id AS language_id, valid_from, valid_to
FROM name_history WHERE kind = 'languages'
