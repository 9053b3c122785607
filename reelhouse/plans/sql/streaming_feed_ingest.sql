-- Reference result of streaming_feed_ingest, appended to warehouse_base.sql.
SELECT id, title, _load_id, _row_id FROM raw_state
