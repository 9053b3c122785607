-- Reference result of actors_snapshot, appended to warehouse_base.sql.
SELECT name AS actor_name, name_id AS actor_id, valid_from, valid_to
FROM name_history WHERE kind = 'cast'
