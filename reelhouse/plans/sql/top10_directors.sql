-- Reference result of top10_directors, appended to warehouse_base.sql.
SELECT * FROM (
    SELECT name_id AS director_id, name AS director_name, years_active, num_movies, avg_rating, total_votes, first_movie_date, last_movie_date,
           row_number() OVER (ORDER BY avg_rating DESC, total_votes DESC, name) AS rank_overall
    FROM (SELECT * FROM entity_stats WHERE kind = 'directors' AND num_movies >= 2)
) WHERE rank_overall <= 10
