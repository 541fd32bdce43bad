SELECT origin_region, destination_region, count(*) AS n_shipments, sum(weight)::BIGINT AS weight
FROM routed_shipments
GROUP BY ALL
