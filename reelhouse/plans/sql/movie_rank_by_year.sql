-- Reference result of movie_rank_by_year, appended to warehouse_base.sql.
SELECT movie_id, CAST(year(release_date) AS INTEGER) AS release_year, rating, vote_count,
       row_number() OVER (PARTITION BY year(release_date) ORDER BY rating DESC, vote_count DESC, movie_id) AS rank_by_year
FROM eligible WHERE poster_path IS NOT NULL
