-- Reference result of company_stats, appended to warehouse_base.sql.
, bridge AS (
    SELECT DISTINCT id AS movie_id, trim(t.tok, ' ') AS name
    FROM stg_movies, unnest(string_split(production_companies, ',')) AS t(tok)
    WHERE production_companies IS NOT NULL AND production_companies <> ''
), bridge_rows AS (
    SELECT b.name, e.movie_id, e.release_date, e.rating, e.vote_count, e.revenue
    FROM bridge b
    JOIN open_movies o ON o.movie_id = b.movie_id
    JOIN eligible e ON e.movie_id = b.movie_id
    WHERE b.name <> ''
)
SELECT md5(name) AS company_id, name AS company_name,
       count(DISTINCT year(release_date)) AS years_active,
       count(*) AS num_movies,
       CAST(sum(rating * 1000000) AS BIGINT) / (count(*) * 1000000) AS avg_rating,
       CAST(sum(vote_count) AS BIGINT) AS total_votes,
       CAST(sum(revenue) AS DECIMAL(34,6)) AS total_revenue,
       min(release_date) AS first_movie_date,
       max(release_date) AS last_movie_date
FROM bridge_rows GROUP BY name
