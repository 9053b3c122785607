-- Reference result of language_code_length_check, appended to warehouse_base.sql.
SELECT movie_id, original_language FROM dim_movies WHERE length(original_language) <> 2
