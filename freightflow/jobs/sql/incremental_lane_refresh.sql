SELECT booked_at::DATE AS booking_date, region_a, region_b, sum(weight_ab)::BIGINT AS weight_ab,
       sum(weight_ba)::BIGINT AS weight_ba, count(*) AS n_shipments
FROM routed_shipments
GROUP BY ALL
