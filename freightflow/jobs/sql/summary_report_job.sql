SELECT dataset_serial, unnest([1, 2, 3, 4])::BIGINT AS line_no,
       unnest(['Number of locations: ' || n_locations, 'Number of regions: ' || n_regions,
               'Number of orders: ' || n_orders, 'Number of packages: ' || n_packages]) AS line
FROM dataset_totals
