-- Reference result of money_not_negative_check, appended to warehouse_base.sql.
SELECT id, 'revenue' AS column_name, revenue AS value FROM stg_movies WHERE revenue < 0
UNION ALL SELECT id, 'budget', budget FROM stg_movies WHERE budget < 0
