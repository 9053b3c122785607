-- Reference result of movies_snapshot_hard_delete, appended to warehouse_base.sql.
, hd_flagged AS (
    SELECT *,
           lag(drop_no) OVER w IS NULL
           OR lag(drop_no) OVER w <> drop_no - 1
           OR title IS DISTINCT FROM lag(title) OVER w
           OR movie_status IS DISTINCT FROM lag(movie_status) OVER w
           OR runtime IS DISTINCT FROM lag(runtime) OVER w
           OR overview IS DISTINCT FROM lag(overview) OVER w
           OR tagline IS DISTINCT FROM lag(tagline) OVER w AS opens
    FROM delivered
    WINDOW w AS (PARTITION BY id ORDER BY drop_no)
), hd_runs AS (
    SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END)
                  OVER (PARTITION BY id ORDER BY drop_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM hd_flagged
), hd_ends AS (
    SELECT id, run, max(drop_no) AS last_no FROM hd_runs GROUP BY id, run
)
SELECT r.id AS movie_id, r.title, r.movie_status, r.runtime, r.overview, r.tagline,
       md5(r.id || '-' || strftime(r.run_at, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       r.run_at AS valid_from, n.run_at AS valid_to
FROM hd_runs r
JOIN hd_ends e ON e.id = r.id AND e.run = r.run
LEFT JOIN drops n ON n.drop_no = e.last_no + 1
WHERE r.opens
