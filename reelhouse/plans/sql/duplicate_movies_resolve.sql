-- Reference result of duplicate_movies_resolve, appended to warehouse_base.sql.
, movie_keys AS (
    SELECT id, 'id:' || trim(id, ' ') AS k FROM stg_movies
    UNION ALL SELECT id, 'imdb:' || trim(imdb_id, ' ') FROM stg_movies WHERE trim(imdb_id, ' ') <> ''
), pairs AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM movie_keys a JOIN movie_keys b ON a.k = b.k AND a.id <> b.id
)
SELECT a AS movie_id, arg_min(b, (length(b), b)) AS master_id, count(*) AS ids
FROM (WITH RECURSIVE reach AS (
          SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON p.a = r.b)
      SELECT a, b FROM reach)
GROUP BY a
