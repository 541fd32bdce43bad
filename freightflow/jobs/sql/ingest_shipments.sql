SELECT line_id, package_no, dataset_serial, origin, destination, duration,
       if(requirements = '', 0, len(string_split(requirements, ','))) AS n_requirements,
       replace(requirements, ',', '|') AS requirements, p[1] AS x, p[2] AS y, p[3] AS z, p[4] AS weight
FROM (SELECT *, generate_subscripts(packages, 1) AS package_no, unnest(packages) AS p FROM decoded_orders)
