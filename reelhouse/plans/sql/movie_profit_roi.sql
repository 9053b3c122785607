-- Reference result of movie_profit_roi, appended to warehouse_base.sql.
SELECT movie_id, revenue, budget, CAST(revenue - budget AS DECIMAL(25,6)) AS profit,
       CASE WHEN budget <> 0 THEN CAST((revenue - budget) / budget AS DOUBLE) END AS roi
FROM performance WHERE movie_valid_to IS NULL
