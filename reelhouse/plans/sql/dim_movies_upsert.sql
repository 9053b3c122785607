-- Reference result of dim_movies_upsert (the last drop applied), appended to warehouse_base.sql.
SELECT movie_sk, movie_id, title, movie_status, release_date, runtime, _load_id FROM dim_movies
