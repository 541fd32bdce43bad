-- Well-formed order lines, with each package as a list of numbers.
SELECT line_id, dataset_serial, fields[1] AS origin, fields[2] AS destination,
       try_cast(fields[3] AS BIGINT) AS duration, fields[4] AS requirements,
       [try_cast(string_split(p, ',') AS BIGINT[]) FOR p IN string_split(fields[5], ';')] AS packages
FROM checked_orders
WHERE reason IS NULL
