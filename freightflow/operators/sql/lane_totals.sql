SELECT *, weight_ab + weight_ba AS total, abs(weight_ab - weight_ba) AS gap,
       region_a <> region_b AND gap > 0 AND gap / greatest(weight_ab, weight_ba) >= 0.33e0 AS is_unbalanced
FROM (
    SELECT region_a, region_b, sum(weight_ab)::BIGINT AS weight_ab, sum(weight_ba)::BIGINT AS weight_ba
    FROM routed_shipments
    GROUP BY ALL
)
