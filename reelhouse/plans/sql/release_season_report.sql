-- Reference result of release_season_report, appended to warehouse_base.sql.
, seasons AS (
    SELECT release_year, revenue, budget, rating,
           CASE WHEN month(release_date) IN (6, 7, 8) THEN 'Summer Season'
                WHEN month(release_date) IN (11, 12) THEN 'Holiday Season' ELSE 'Regular Season' END AS movie_season
    FROM performance WHERE movie_valid_to IS NULL AND release_date IS NOT NULL
)
SELECT release_year, movie_season, count(*) AS movies, CAST(sum(revenue) AS DECIMAL(34,6)) AS total_revenue,
       CAST(sum(revenue - budget) AS DECIMAL(35,6)) AS total_profit,
       CAST(sum(CASE WHEN rating > 0 THEN rating END) AS DOUBLE) / nullif(count(CASE WHEN rating > 0 THEN 1 END), 0) AS avg_rating,
       CAST(sum(revenue) AS DOUBLE) / CAST(sum(sum(revenue)) OVER (PARTITION BY release_year) AS DOUBLE) AS revenue_share
FROM seasons GROUP BY release_year, movie_season
