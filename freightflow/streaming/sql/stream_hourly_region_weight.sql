SELECT origin_region, date_trunc('hour', booked_at) AS hour_start, count(*) AS n_shipments,
       sum(weight)::BIGINT AS weight
FROM routed_shipments
WHERE booked_at IS NOT NULL
GROUP BY ALL
