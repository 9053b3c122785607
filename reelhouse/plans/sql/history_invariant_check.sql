-- Reference result of history_invariant_check, appended to warehouse_base.sql.
SELECT p.movie_id, p.problem, c.versions FROM (
    SELECT DISTINCT movie_id, 'repeated_row' AS problem FROM (
        SELECT movie_id FROM movie_versions
        GROUP BY movie_id, title, movie_status, release_date, runtime, overview, tagline, original_language,
                 load_id, scd_id, updated_at, valid_from, valid_to
        HAVING count(*) > 1)
    UNION ALL
    SELECT movie_id, 'open_versions' FROM (SELECT DISTINCT * FROM movie_versions)
    WHERE valid_to IS NULL GROUP BY movie_id HAVING count(*) >= 2
    UNION ALL
    SELECT DISTINCT a.movie_id, 'overlap'
    FROM (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM movie_versions)) a
    JOIN (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM movie_versions)) b
      ON a.movie_id = b.movie_id
    WHERE (a.valid_from, a.valid_to, a.scd_id, a.title, a.movie_status, a.release_date, a.runtime, a.overview,
           a.tagline, a.original_language, a.load_id, a.updated_at)
          IS DISTINCT FROM
          (b.valid_from, b.valid_to, b.scd_id, b.title, b.movie_status, b.release_date, b.runtime, b.overview,
           b.tagline, b.original_language, b.load_id, b.updated_at)
      AND a.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31 00:00:00')
      AND b.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-12-31 00:00:00')
      AND a.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-12-31 00:00:00')
      AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31 00:00:00')
    UNION ALL
    SELECT DISTINCT movie_id, 'empty_interval' FROM movie_versions
    WHERE valid_to IS NOT NULL AND valid_to <= valid_from
) p
JOIN (SELECT movie_id, count(*) AS versions FROM (SELECT DISTINCT * FROM movie_versions) GROUP BY movie_id) c
  USING (movie_id)
