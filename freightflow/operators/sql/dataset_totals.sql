-- The four totals of each dataset that has any line.
SELECT dataset_serial,
       count(*) FILTER (relation = 'locations') AS n_locations,
       count(*) FILTER (relation = 'regions') AS n_regions,
       count(*) FILTER (relation = 'orders') AS n_orders,
       coalesce(sum(len(string_split(string_split(line, chr(9))[5], ';'))) FILTER (relation = 'orders'), 0)::BIGINT
           AS n_packages
FROM (
    SELECT dataset_serial, line, 'locations' AS relation FROM location_lines
    UNION ALL SELECT dataset_serial, line, 'regions' FROM region_lines
    UNION ALL SELECT dataset_serial, line, 'orders' FROM order_lines
)
GROUP BY ALL
