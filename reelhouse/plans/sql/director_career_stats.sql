-- Reference result of director_career_stats, appended to warehouse_base.sql.
SELECT name_id AS director_id, name AS director_name, years_active, num_movies, avg_rating, total_votes, first_movie_date, last_movie_date
FROM entity_stats WHERE kind = 'directors'
