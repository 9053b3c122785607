-- Reference result of feed_landing_load, appended to warehouse_base.sql.
SELECT a.id, a.title, a.vote_average, a.vote_count, a.status, a.release_date, a.revenue, a.runtime, a.budget,
       a.imdb_id, a.original_language, a.original_title, a.overview, a.popularity, a.tagline, a.genres,
       a.production_companies, a.production_countries, a.spoken_languages, a."cast", a.director,
       a.director_of_photography, a.writers, a.producers, a.music_composer, a.imdb_rating, a.imdb_votes,
       a.poster_path, a.load_id AS _load_id, md5(a.id || '-' || a.load_id) AS _row_id
FROM accepted a
WHERE a.load_id = (SELECT max(load_id) FROM feed_loads)
