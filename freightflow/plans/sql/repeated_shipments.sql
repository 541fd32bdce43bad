SELECT min(shipment_id) AS first_id, max(shipment_id) AS last_id, count(*) AS n_copies, origin, destination
FROM (SELECT *, [[p.x, p.y, p.z, p.weight] FOR p IN packages] AS package_values FROM shipments)
GROUP BY origin, destination, duration, requirements, package_values, booked_at
HAVING count(*) > 1
