-- Shipments that the text format can hold, with their order line.
SELECT *,
       concat_ws(chr(9), origin, destination, duration, array_to_string(coalesce(requirements, []), ','),
                 array_to_string([concat_ws(',', p.x, p.y, p.z, p.weight) FOR p IN packages], ';')) AS line
FROM shipments
WHERE regexp_full_match(origin, '\w+') AND regexp_full_match(destination, '\w+') AND duration >= 0
    AND coalesce(len([r FOR r IN requirements IF regexp_full_match(r, '\w+')]) = len(requirements), true)
    AND len(packages) > 0
    AND len([p FOR p IN packages IF p.x >= 0 AND p.y >= 0 AND p.z >= 0 AND p.weight >= 0]) = len(packages)
