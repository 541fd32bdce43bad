SELECT s.dataset_serial, o.region_code AS origin_region, d.region_code AS destination_region,
       sum(list_sum([p[4] FOR p IN packages]))::BIGINT AS weight
FROM decoded_orders s
JOIN dataset_locations o ON o.dataset_serial = s.dataset_serial AND o.location_code = s.origin
JOIN dataset_locations d ON d.dataset_serial = s.dataset_serial AND d.location_code = s.destination
GROUP BY ALL
