-- Reference result of raw_merge (the last drop merged onto all earlier ones), appended to warehouse_base.sql.
SELECT * FROM raw_state
