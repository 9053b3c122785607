-- Reference result of companies_snapshot, appended to warehouse_base.sql.
SELECT name AS company_name, name_id AS company_id, valid_from, valid_to
FROM name_history WHERE kind = 'companies'
