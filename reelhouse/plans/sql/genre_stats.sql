-- Reference result of genre_stats, appended to warehouse_base.sql.
SELECT name_id AS genre_id, name AS genre_name, years_active, num_movies, avg_rating, total_votes, total_revenue, first_movie_date, last_movie_date
FROM entity_stats WHERE kind = 'genres'
