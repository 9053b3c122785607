-- Reference result of name_variants_resolve, appended to warehouse_base.sql.
, counted AS (
    SELECT CASE kind WHEN 'cast' THEN 'actor' WHEN 'directors' THEN 'director' WHEN 'genres' THEN 'genre'
                     WHEN 'companies' THEN 'company' WHEN 'countries' THEN 'country' ELSE 'language' END AS kind,
           name, count(DISTINCT movie_id) AS movies
    FROM links WHERE name <> '' GROUP BY ALL
), keyed AS (
    SELECT *, regexp_replace(nfc_normalize(lower(name)), ' +', ' ', 'g') AS k FROM counted
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY kind, k) AS spellings,
           first_value(name) OVER (PARTITION BY kind, k ORDER BY movies DESC, name) AS preferred_name
    FROM keyed
)
SELECT kind, name, movies, preferred_name FROM ranked WHERE spellings > 1
