-- Reference result of vote_average_range_check, appended to warehouse_base.sql.
SELECT id, vote_average FROM stg_movies WHERE vote_average < 0 OR vote_average > 10
