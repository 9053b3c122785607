-- Reference result of feed_repeated_ids_check, appended to warehouse_base.sql.
SELECT load_id, id, records FROM id_records WHERE records >= 2
