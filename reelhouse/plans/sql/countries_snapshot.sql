-- Reference result of countries_snapshot, appended to warehouse_base.sql.
SELECT name AS country_name, name_id AS country_id, valid_from, valid_to
FROM name_history WHERE kind = 'countries'
