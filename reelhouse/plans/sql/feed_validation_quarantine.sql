-- Reference result of feed_validation_quarantine, appended to warehouse_base.sql.
SELECT load_id, file_name, line_number, id, reason FROM (
    SELECT r.load_id, r.file_name, r.line_number, r.id,
           CASE
             WHEN c.records >= 2 THEN 'repeated_id'
             WHEN r.id IS NULL OR r.title IS NULL OR r.release_date IS NULL THEN 'missing_required'
             WHEN NOT (
                   coalesce(r.vote_average, '') = '' OR regexp_full_match(r.vote_average, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'))
               OR NOT (coalesce(r.vote_count, '') = '' OR regexp_full_match(r.vote_count, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'))
               OR NOT (coalesce(r.revenue, '') = '' OR regexp_full_match(r.revenue, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'))
               OR NOT (coalesce(r.runtime, '') = '' OR regexp_full_match(r.runtime, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'))
               OR NOT (coalesce(r.budget, '') = '' OR regexp_full_match(r.budget, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'))
               OR NOT (coalesce(r.popularity, '') = '' OR regexp_full_match(r.popularity, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'))
               OR NOT (coalesce(r.imdb_rating, '') = '' OR regexp_full_match(r.imdb_rating, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'))
               OR NOT (coalesce(r.imdb_votes, '') = '' OR regexp_full_match(r.imdb_votes, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?'))
               THEN 'bad_number'
             WHEN r.release_date <> '' AND NOT (regexp_full_match(r.release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                AND try_strptime(r.release_date, '%Y-%m-%d') IS NOT NULL)
               THEN 'bad_date'
           END AS reason
    FROM records r JOIN id_records c ON c.load_id = r.load_id AND c.id = r.id
) WHERE reason IS NOT NULL
