-- Reference result of late_export_repair, appended to warehouse_base.sql.
, exported AS (
    SELECT a.*, max(a.load_id) OVER (PARTITION BY a.id) AS stale_load_id,
           row_number() OVER (PARTITION BY a.id ORDER BY l.exported_at DESC NULLS LAST, a.load_id) AS place
    FROM accepted a LEFT JOIN feed_loads l ON l.load_id = a.load_id
)
SELECT id, stale_load_id, load_id, title, status, vote_average, vote_count, revenue, genres, imdb_rating, imdb_votes
FROM exported WHERE place = 1 AND stale_load_id <> load_id
