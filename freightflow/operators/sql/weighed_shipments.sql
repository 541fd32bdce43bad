-- Shipments with packages whose weights are all present and not negative.
SELECT *, list_sum([p.weight FOR p IN packages])::BIGINT AS weight
FROM shipments
WHERE len(packages) > 0 AND len([p FOR p IN packages IF p.weight >= 0]) = len(packages)
