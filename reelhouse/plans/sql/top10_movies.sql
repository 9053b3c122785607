-- Reference result of top10_movies, appended to warehouse_base.sql.
SELECT movie_id, title, release_date, poster_path,
       'https://image.tmdb.org/t/p/w500' || poster_path AS poster_url,
       rating, vote_count, revenue, budget, popularity, release_year, rank_by_year, rank_overall
FROM (
    SELECT *, CAST(year(release_date) AS INTEGER) AS release_year,
           row_number() OVER (PARTITION BY year(release_date) ORDER BY rating DESC, vote_count DESC, movie_id) AS rank_by_year,
           row_number() OVER (ORDER BY rating DESC, vote_count DESC, movie_id) AS rank_overall
    FROM eligible WHERE poster_path IS NOT NULL
) WHERE rank_overall <= 10
