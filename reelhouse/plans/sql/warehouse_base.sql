-- Shared building blocks of the reference queries, written for DuckDB over the
-- source tables movie_feed, feed_loads and movie_versions.  Each reference query
-- appends its final SELECT to this WITH list.
WITH
drops AS (
    SELECT load_id, run_at,
           row_number() OVER (ORDER BY load_id) AS drop_no,
           lead(run_at) OVER (ORDER BY load_id) AS next_run_at
    FROM feed_loads
),
feed_rows AS (
    SELECT *, count(*) OVER (PARTITION BY file_name, line_number) AS _copies,
           row_number() OVER (PARTITION BY file_name, line_number ORDER BY load_id) AS _copy
    FROM movie_feed
),
records AS (
    SELECT * EXCLUDE (_copy, _copies) FROM feed_rows WHERE _copy = 1
),
id_records AS (
    SELECT load_id, id, count(*) AS records FROM records GROUP BY load_id, id
),
accepted AS (
    SELECT r.* FROM records r
    JOIN id_records c ON c.load_id = r.load_id AND c.id = r.id
    WHERE c.records = 1
),
id_span AS (
    SELECT id, min(load_id) AS first_load, max(load_id) AS last_load,
           max(CASE WHEN title IS NOT NULL AND release_date IS NOT NULL THEN load_id END) AS good_load
    FROM accepted GROUP BY id
),
raw_state AS (
    SELECT a.id, a.title, a.vote_average, a.vote_count, a.status, a.release_date, a.revenue, a.runtime,
           a.budget, a.imdb_id, a.original_language, a.original_title, a.overview, a.popularity, a.tagline,
           a.genres, a.production_companies, a.production_countries, a.spoken_languages, a."cast",
           a.director, a.director_of_photography, a.writers, a.producers, a.music_composer, a.imdb_rating,
           a.imdb_votes, a.poster_path, a.load_id AS _load_id, md5(a.id || '-' || s.first_load) AS _row_id
    FROM accepted a JOIN id_span s ON s.id = a.id AND s.last_load = a.load_id
),
deliveries AS (
    SELECT a.id, a.title, a.vote_average, a.vote_count, a.status AS movie_status, a.release_date, a.revenue,
           a.runtime, a.budget, a.imdb_id, a.original_language, a.original_title, a.overview, a.popularity,
           a.tagline, a.genres, a.production_companies, a.production_countries, a.spoken_languages,
           a."cast" AS movie_cast, a.director, a.director_of_photography, a.writers, a.producers,
           a.music_composer, a.imdb_rating, a.imdb_votes, a.poster_path, a.load_id AS _load_id
    FROM accepted a
    WHERE a.title IS NOT NULL AND a.release_date IS NOT NULL
),
movies_raw AS (
    SELECT d.*, md5(d.id || '-' || s.first_load) AS _row_id
    FROM deliveries d JOIN id_span s ON s.id = d.id AND s.good_load = d._load_id
),
staged_rows AS (
    SELECT 'final' AS _src, * EXCLUDE (_row_id) FROM movies_raw
    UNION ALL
    SELECT 'delivery' AS _src, * FROM deliveries
),
typed AS (
    SELECT _src, id,
           trim(title, ' ') AS title,
           CASE WHEN regexp_full_match(vote_average, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(vote_average AS DECIMAL(24,6)) END AS vote_average,
           CASE WHEN regexp_full_match(vote_count, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(floor(try_cast(vote_count AS DECIMAL(38,18))) AS INTEGER) END AS vote_count,
           movie_status,
           CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_date,
           CASE WHEN regexp_full_match(revenue, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(revenue AS DECIMAL(24,6)) END AS revenue,
           CASE WHEN regexp_full_match(runtime, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(floor(try_cast(runtime AS DECIMAL(38,18))) AS INTEGER) END AS runtime,
           CASE WHEN regexp_full_match(budget, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(budget AS DECIMAL(24,6)) END AS budget,
           imdb_id, lower(original_language) AS original_language, original_title, overview,
           CASE WHEN regexp_full_match(popularity, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(popularity AS DECIMAL(24,6)) END AS popularity,
           tagline, genres, production_companies, production_countries, spoken_languages,
           CASE WHEN regexp_full_match(imdb_rating, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(imdb_rating AS DECIMAL(24,6)) END AS imdb_rating,
           CASE WHEN regexp_full_match(imdb_votes, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(floor(try_cast(imdb_votes AS DECIMAL(38,18))) AS INTEGER) END AS imdb_votes,
           poster_path, _load_id,
           vote_average AS _t_vote_average, vote_count AS _t_vote_count, release_date AS _t_release_date,
           revenue AS _t_revenue, runtime AS _t_runtime, budget AS _t_budget, popularity AS _t_popularity,
           imdb_rating AS _t_imdb_rating, imdb_votes AS _t_imdb_votes
    FROM staged_rows
),
typed_ok AS (
    SELECT * FROM typed
    WHERE (coalesce(_t_vote_average, '') = '' OR vote_average IS NOT NULL)
      AND (coalesce(_t_vote_count, '') = '' OR vote_count IS NOT NULL)
      AND (coalesce(_t_release_date, '') = '' OR release_date IS NOT NULL)
      AND (coalesce(_t_revenue, '') = '' OR revenue IS NOT NULL)
      AND (coalesce(_t_runtime, '') = '' OR runtime IS NOT NULL)
      AND (coalesce(_t_budget, '') = '' OR budget IS NOT NULL)
      AND (coalesce(_t_popularity, '') = '' OR popularity IS NOT NULL)
      AND (coalesce(_t_imdb_rating, '') = '' OR imdb_rating IS NOT NULL)
      AND (coalesce(_t_imdb_votes, '') = '' OR imdb_votes IS NOT NULL)
),
stg_movies AS (
    SELECT id, title, vote_average, vote_count, movie_status, release_date, revenue, runtime, budget, imdb_id,
           original_language, original_title, overview, popularity, tagline, genres, production_companies,
           production_countries, spoken_languages, imdb_rating, imdb_votes, poster_path, _load_id
    FROM typed_ok WHERE _src = 'final'
),
dim_movies AS (
    SELECT md5(id) AS movie_sk, id AS movie_id, title, movie_status, release_date, runtime, imdb_id,
           original_language, original_title, overview, tagline, production_companies, production_countries,
           spoken_languages, poster_path, _load_id
    FROM stg_movies
),
list_cells AS (
    SELECT 'final' AS _src, id, _load_id, 'cast' AS kind, movie_cast AS cell FROM movies_raw
    UNION ALL SELECT 'final', id, _load_id, 'directors', director FROM movies_raw
    UNION ALL SELECT 'final', id, _load_id, 'genres', genres FROM movies_raw
    UNION ALL SELECT 'final', id, _load_id, 'companies', production_companies FROM movies_raw
    UNION ALL SELECT 'final', id, _load_id, 'countries', production_countries FROM movies_raw
    UNION ALL SELECT 'final', id, _load_id, 'languages', spoken_languages FROM movies_raw
    UNION ALL SELECT 'delivery', id, _load_id, 'cast', movie_cast FROM deliveries
    UNION ALL SELECT 'delivery', id, _load_id, 'directors', director FROM deliveries
    UNION ALL SELECT 'delivery', id, _load_id, 'genres', genres FROM deliveries
    UNION ALL SELECT 'delivery', id, _load_id, 'companies', production_companies FROM deliveries
    UNION ALL SELECT 'delivery', id, _load_id, 'countries', production_countries FROM deliveries
    UNION ALL SELECT 'delivery', id, _load_id, 'languages', spoken_languages FROM deliveries
),
all_links AS (
    SELECT DISTINCT _src, kind, id AS movie_id, trim(t.tok, ' ') AS name, _load_id
    FROM list_cells, unnest(string_split(cell, ',')) AS t(tok)
    WHERE cell IS NOT NULL AND cell <> ''
),
links AS (
    SELECT kind, movie_id, name, _load_id FROM all_links
    WHERE _src = 'final' AND (kind NOT IN ('directors', 'genres') OR name <> '')
),
name_first AS (
    SELECT l.kind, l.name, min(l._load_id) AS first_load
    FROM all_links l WHERE l._src = 'delivery' AND l.name <> ''
    GROUP BY l.kind, l.name
),
name_history AS (
    SELECT f.kind, f.name, md5(f.name) AS name_id, d.run_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to,
           md5(f.name || '-' || strftime(d.run_at, '%Y-%m-%d %H:%M:%S')) AS version_sk
    FROM name_first f JOIN drops d ON d.load_id = f.first_load
),
delivered AS (
    SELECT t.*, d.run_at, d.drop_no, d.next_run_at
    FROM typed_ok t JOIN drops d ON d.load_id = t._load_id
    WHERE t._src = 'delivery'
),
movie_changes AS (
    SELECT *,
           lag(drop_no) OVER w IS NULL
           OR title IS DISTINCT FROM lag(title) OVER w
           OR movie_status IS DISTINCT FROM lag(movie_status) OVER w
           OR runtime IS DISTINCT FROM lag(runtime) OVER w
           OR overview IS DISTINCT FROM lag(overview) OVER w
           OR tagline IS DISTINCT FROM lag(tagline) OVER w AS _opens
    FROM delivered
    WINDOW w AS (PARTITION BY id ORDER BY drop_no)
),
movie_history AS (
    SELECT id AS movie_id, title, movie_status, release_date, runtime, imdb_id, original_language,
           original_title, overview, tagline, production_companies, production_countries, spoken_languages,
           poster_path, _load_id,
           md5(id || '-' || strftime(run_at, '%Y-%m-%d %H:%M:%S')) AS scd_id,
           run_at AS valid_from,
           lead(run_at) OVER (PARTITION BY id ORDER BY drop_no) AS valid_to,
           md5(id || '-' || strftime(run_at, '%Y-%m-%d %H:%M:%S')) AS movie_version_sk
    FROM movie_changes WHERE _opens
),
performance AS (
    SELECT h.movie_version_sk AS movie_performance_sk, s.id AS movie_id, h.title AS movie_title,
           h.release_date, h.movie_version_sk, h.valid_from AS movie_valid_from, h.valid_to AS movie_valid_to,
           CAST(year(h.release_date) AS INTEGER) AS release_year,
           CAST(quarter(h.release_date) AS INTEGER) AS release_quarter,
           s.revenue, s.budget, coalesce(s.imdb_rating, 0) AS rating, coalesce(s.imdb_votes, 0) AS vote_count,
           coalesce(s.popularity, 0) AS popularity, s._load_id
    FROM stg_movies s JOIN movie_history h ON h.movie_id = s.id
    WHERE s.revenue > 1
),
eligible AS (
    SELECT p.movie_id, p.rating, p.vote_count, p.revenue, p.budget, p.popularity, d.release_date,
           d.title, d.poster_path
    FROM performance p JOIN dim_movies d ON d.movie_id = p.movie_id
    WHERE p.movie_valid_to IS NULL AND p.rating > 0 AND p.vote_count > 100
),
open_movies AS (
    SELECT movie_id FROM movie_history WHERE valid_to IS NULL
),
entity_rows AS (
    SELECT l.kind, l.name, e.movie_id, e.release_date, e.rating, e.vote_count, e.revenue
    FROM links l
    JOIN open_movies o ON o.movie_id = l.movie_id
    JOIN eligible e ON e.movie_id = l.movie_id
    WHERE l.kind = 'cast' AND l.name <> ''
    UNION ALL
    SELECT l.kind, l.name, e.movie_id, e.release_date, e.rating, e.vote_count, e.revenue
    FROM links l
    JOIN open_movies o ON o.movie_id = l.movie_id
    JOIN eligible e ON e.movie_id = l.movie_id
    WHERE l.kind = 'directors'
    UNION ALL
    SELECT 'genres' AS kind, g.name, e.movie_id, e.release_date, e.rating, e.vote_count, e.revenue
    FROM (SELECT DISTINCT id AS movie_id, trim(t.tok, ' ') AS name
          FROM stg_movies, unnest(string_split(genres, ',')) AS t(tok)
          WHERE genres IS NOT NULL AND genres <> '') g
    JOIN open_movies o ON o.movie_id = g.movie_id
    JOIN eligible e ON e.movie_id = g.movie_id
    WHERE g.name <> ''
),
entity_stats AS (
    SELECT kind, name, md5(name) AS name_id,
           count(DISTINCT year(release_date)) AS years_active,
           count(*) AS num_movies,
           CAST(sum(rating * 1000000) AS BIGINT) / (count(*) * 1000000) AS avg_rating,
           CAST(sum(vote_count) AS BIGINT) AS total_votes,
           CAST(sum(revenue) AS DECIMAL(34,6)) AS total_revenue,
           min(release_date) AS first_movie_date,
           max(release_date) AS last_movie_date
    FROM entity_rows GROUP BY kind, name
)
