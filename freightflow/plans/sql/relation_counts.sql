SELECT 'regions' AS relation, count(*) AS n_rows FROM regions
UNION ALL SELECT 'locations', count(*) FROM locations
UNION ALL SELECT 'shipments', count(*) FROM shipments
