-- Reference result of actor_career_stats, appended to warehouse_base.sql.
SELECT name_id AS actor_id, name AS actor_name, years_active, num_movies, avg_rating, total_votes, first_movie_date, last_movie_date
FROM entity_stats WHERE kind = 'cast'
