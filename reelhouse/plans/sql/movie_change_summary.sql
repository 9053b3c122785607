-- Reference result of movie_change_summary, appended to warehouse_base.sql.
, firsts AS (
    SELECT movie_id, min(valid_from) AS first_from FROM movie_history GROUP BY movie_id
)
SELECT d.load_id, d.run_at,
       count(CASE WHEN h.valid_from = f.first_from THEN 1 END) AS new_movies,
       count(CASE WHEN h.valid_from > f.first_from THEN 1 END) AS changed_movies
FROM drops d
LEFT JOIN movie_history h ON h.valid_from = d.run_at
LEFT JOIN firsts f ON f.movie_id = h.movie_id
GROUP BY d.load_id, d.run_at
