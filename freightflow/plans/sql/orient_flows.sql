SELECT origin_region, destination_region, region_a, region_b,
       sum(weight_ab)::BIGINT AS weight_ab, sum(weight_ba)::BIGINT AS weight_ba, region_a = region_b AS is_intra
FROM routed_shipments
GROUP BY ALL
