-- Reference result of warehouse_restart_after_stop, appended to warehouse_base.sql.
SELECT id, title, _load_id, _row_id FROM raw_state
