-- Reference result of movie_current_versions, appended to warehouse_base.sql.
SELECT movie_id, movie_version_sk, title, valid_from
FROM movie_history WHERE valid_to IS NULL
