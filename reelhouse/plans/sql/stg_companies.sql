-- Reference result of stg_companies, appended to warehouse_base.sql.
SELECT movie_id, name AS company_name, _load_id FROM links WHERE kind = 'companies'
