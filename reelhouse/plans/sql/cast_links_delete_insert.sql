-- Reference result of cast_links_delete_insert, appended to warehouse_base.sql.
SELECT movie_id, name AS person_name, 'actor' AS role_type, max(_load_id) AS _load_id
FROM all_links WHERE _src = 'delivery' AND kind = 'cast' GROUP BY movie_id, name
