-- Reference result of incremental_batch_select at the sixth drop, appended to warehouse_base.sql.
, chosen AS (
    SELECT load_id AS l FROM drops WHERE drop_no = 6
), source_rows AS (
    SELECT a.id, a.title, a.release_date, a.load_id AS _load_id,
           row_number() OVER (PARTITION BY a.id ORDER BY a.load_id DESC) AS pick
    FROM accepted a WHERE a.load_id <= (SELECT l FROM chosen)
), target_rows AS (
    SELECT id, max(load_id) AS _load_id FROM accepted
    WHERE load_id < (SELECT l FROM chosen) AND title IS NOT NULL AND release_date IS NOT NULL
    GROUP BY id
)
SELECT s.id, s._load_id FROM source_rows s
WHERE s.pick = 1 AND s.title IS NOT NULL AND s.release_date IS NOT NULL
  AND (s._load_id > (SELECT max(_load_id) FROM target_rows)
       OR s.id NOT IN (SELECT id FROM target_rows))
