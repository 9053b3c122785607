-- Reference result of movie_versions_as_of, appended to warehouse_base.sql.
SELECT movie_id, title, movie_status, runtime, scd_id, valid_from, valid_to FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY valid_from DESC, scd_id DESC) AS pick
    FROM (SELECT DISTINCT * FROM movie_versions)
    WHERE valid_from <= TIMESTAMP '2024-06-30 00:00:00'
      AND (valid_to IS NULL OR TIMESTAMP '2024-06-30 00:00:00' < valid_to)
) WHERE pick = 1
