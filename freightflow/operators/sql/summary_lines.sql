-- The summary report of the network.
SELECT 1::BIGINT AS line_no, 'Number of locations: ' || count(*) AS line FROM locations
UNION ALL SELECT 2, 'Number of regions: ' || count(*) FROM regions
UNION ALL SELECT 3, 'Number of orders: ' || count(*) FROM shipments
UNION ALL SELECT 4, 'Number of packages: ' || coalesce(sum(len(packages)), 0) FROM shipments
