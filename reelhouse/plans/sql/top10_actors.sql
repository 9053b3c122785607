-- Reference result of top10_actors, appended to warehouse_base.sql.
SELECT * FROM (
    SELECT name_id AS actor_id, name AS actor_name, years_active, num_movies, avg_rating, total_votes, first_movie_date, last_movie_date,
           row_number() OVER (ORDER BY avg_rating DESC, total_votes DESC, name) AS rank_overall
    FROM (SELECT * FROM entity_stats WHERE kind = 'cast' AND num_movies >= 3)
) WHERE rank_overall <= 10
