-- Reference result of performance_movie_unique_check, appended to warehouse_base.sql.
SELECT movie_id, count(*) AS rows FROM performance
WHERE movie_valid_to IS NULL GROUP BY movie_id HAVING count(*) > 1
