-- Reference result of movie_status_values_check, appended to warehouse_base.sql.
SELECT movie_status, count(*) AS movies FROM dim_movies
WHERE movie_status NOT IN ('Released', 'Post Production', 'In Production') GROUP BY movie_status
