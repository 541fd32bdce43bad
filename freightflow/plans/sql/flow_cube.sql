SELECT grouping(origin_region, destination_region, duration) AS rolled_up,
       origin_region, destination_region, duration,
       count(*) AS n_shipments, count(DISTINCT origin) AS n_origins, sum(weight)::BIGINT AS weight
FROM routed_shipments
GROUP BY CUBE (origin_region, destination_region, duration)
HAVING count(*) > 0
