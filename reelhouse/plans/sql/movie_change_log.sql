-- Reference result of movie_change_log, appended to warehouse_base.sql.
, states AS (
    SELECT t.*, o.id IS NOT NULL AS present
    FROM typed t LEFT JOIN typed_ok o ON o._src = t._src AND o.id = t.id AND o._load_id = t._load_id
    WHERE t._src = 'delivery'
), pairs AS (
    SELECT _load_id, id, present, coalesce(lag(present) OVER w, false) AS was, [
        {'c': 'title', 'o': CAST(lag(title) OVER w AS VARCHAR), 'n': CAST(title AS VARCHAR)},
        {'c': 'vote_average', 'o': CAST(lag(vote_average) OVER w AS VARCHAR), 'n': CAST(vote_average AS VARCHAR)},
        {'c': 'vote_count', 'o': CAST(lag(vote_count) OVER w AS VARCHAR), 'n': CAST(vote_count AS VARCHAR)},
        {'c': 'movie_status', 'o': CAST(lag(movie_status) OVER w AS VARCHAR), 'n': CAST(movie_status AS VARCHAR)},
        {'c': 'release_date', 'o': CAST(lag(release_date) OVER w AS VARCHAR), 'n': CAST(release_date AS VARCHAR)},
        {'c': 'revenue', 'o': CAST(lag(revenue) OVER w AS VARCHAR), 'n': CAST(revenue AS VARCHAR)},
        {'c': 'runtime', 'o': CAST(lag(runtime) OVER w AS VARCHAR), 'n': CAST(runtime AS VARCHAR)},
        {'c': 'budget', 'o': CAST(lag(budget) OVER w AS VARCHAR), 'n': CAST(budget AS VARCHAR)},
        {'c': 'imdb_id', 'o': CAST(lag(imdb_id) OVER w AS VARCHAR), 'n': CAST(imdb_id AS VARCHAR)},
        {'c': 'original_language', 'o': CAST(lag(original_language) OVER w AS VARCHAR), 'n': CAST(original_language AS VARCHAR)},
        {'c': 'original_title', 'o': CAST(lag(original_title) OVER w AS VARCHAR), 'n': CAST(original_title AS VARCHAR)},
        {'c': 'overview', 'o': CAST(lag(overview) OVER w AS VARCHAR), 'n': CAST(overview AS VARCHAR)},
        {'c': 'popularity', 'o': CAST(lag(popularity) OVER w AS VARCHAR), 'n': CAST(popularity AS VARCHAR)},
        {'c': 'tagline', 'o': CAST(lag(tagline) OVER w AS VARCHAR), 'n': CAST(tagline AS VARCHAR)},
        {'c': 'genres', 'o': CAST(lag(genres) OVER w AS VARCHAR), 'n': CAST(genres AS VARCHAR)},
        {'c': 'production_companies', 'o': CAST(lag(production_companies) OVER w AS VARCHAR), 'n': CAST(production_companies AS VARCHAR)},
        {'c': 'production_countries', 'o': CAST(lag(production_countries) OVER w AS VARCHAR), 'n': CAST(production_countries AS VARCHAR)},
        {'c': 'spoken_languages', 'o': CAST(lag(spoken_languages) OVER w AS VARCHAR), 'n': CAST(spoken_languages AS VARCHAR)},
        {'c': 'imdb_rating', 'o': CAST(lag(imdb_rating) OVER w AS VARCHAR), 'n': CAST(imdb_rating AS VARCHAR)},
        {'c': 'imdb_votes', 'o': CAST(lag(imdb_votes) OVER w AS VARCHAR), 'n': CAST(imdb_votes AS VARCHAR)},
        {'c': 'poster_path', 'o': CAST(lag(poster_path) OVER w AS VARCHAR), 'n': CAST(poster_path AS VARCHAR)}] AS cells
    FROM states WINDOW w AS (PARTITION BY id ORDER BY _load_id)
), cells AS (
    SELECT _load_id, id, unnest(cells) AS x FROM pairs WHERE present AND was
)
SELECT _load_id AS load_id, id AS movie_id, x.c AS column_name, x.o AS old_value, x.n AS new_value
FROM cells WHERE x.o IS DISTINCT FROM x.n
UNION ALL SELECT _load_id, id, 'id', NULL, id FROM pairs WHERE present AND NOT was
UNION ALL SELECT _load_id, id, 'id', id, NULL FROM pairs WHERE was AND NOT present
