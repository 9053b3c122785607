-- Reference result of load_audit, appended to warehouse_base.sql.
SELECT r.load_id,
       count(*) AS records,
       (SELECT count(*) FROM movie_feed f WHERE f.load_id = r.load_id) - count(*) AS repeated_lines,
       sum(CASE WHEN c.records >= 2 THEN 1 ELSE 0 END) AS rejected,
       sum(CASE WHEN c.records = 1 AND s.first_load = r.load_id THEN 1 ELSE 0 END) AS new_ids,
       sum(CASE WHEN c.records = 1 AND s.first_load < r.load_id THEN 1 ELSE 0 END) AS known_ids
FROM records r
JOIN id_records c ON c.load_id = r.load_id AND c.id = r.id
LEFT JOIN id_span s ON s.id = r.id
GROUP BY r.load_id
