-- Reference result of required_fields_check, appended to warehouse_base.sql.
SELECT id, 'id' AS column_name FROM raw_state WHERE id IS NULL
UNION ALL SELECT id, 'title' FROM raw_state WHERE title IS NULL
UNION ALL SELECT id, 'release_date' FROM raw_state WHERE release_date IS NULL
