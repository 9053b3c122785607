-- Reference result of raw_replay_all_loads, appended to warehouse_base.sql.
SELECT * FROM raw_state
