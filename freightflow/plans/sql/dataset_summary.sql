SELECT (SELECT count(*) FROM locations) AS n_locations, (SELECT count(*) FROM regions) AS n_regions,
       count(*) AS n_shipments, coalesce(sum(len(packages)), 0)::BIGINT AS n_packages
FROM shipments
