-- Reference result of release_date_range_check, appended to warehouse_base.sql.
SELECT movie_id, release_date FROM dim_movies
WHERE release_date < DATE '1900-01-01' OR release_date > DATE '2030-12-31'
