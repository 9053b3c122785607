-- Reference result of runtime_range_check, appended to warehouse_base.sql.
SELECT movie_id, runtime FROM dim_movies WHERE runtime < 0 OR runtime > 1000
