SELECT *,
       EXISTS (SELECT 1 FROM region_lines r WHERE r.dataset_serial = l.dataset_serial AND r.line = l.region_code)
           AS region_listed
FROM dataset_locations l
