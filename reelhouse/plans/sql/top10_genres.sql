-- Reference result of top10_genres, appended to warehouse_base.sql.
SELECT * FROM (
    SELECT name_id AS genre_id, name AS genre_name, years_active, num_movies, avg_rating, total_votes, total_revenue, first_movie_date, last_movie_date,
           row_number() OVER (ORDER BY avg_rating DESC, total_votes DESC, name) AS rank_by_rating,
           row_number() OVER (ORDER BY total_revenue DESC, name) AS rank_by_revenue
    FROM entity_stats WHERE kind = 'genres' AND num_movies >= 5
) WHERE rank_by_rating <= 10
