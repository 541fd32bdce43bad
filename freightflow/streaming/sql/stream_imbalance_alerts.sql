WITH running AS (
    SELECT shipment_id, region_a, region_b, (sum(weight_ab) OVER lane)::BIGINT AS weight_ab,
           (sum(weight_ba) OVER lane)::BIGINT AS weight_ba
    FROM routed_shipments
    WHERE region_a <> region_b
    WINDOW lane AS (PARTITION BY region_a, region_b ORDER BY shipment_id)
), judged AS (
    SELECT *, weight_ab <> weight_ba AND abs(weight_ab - weight_ba) / greatest(weight_ab, weight_ba) >= 0.33e0
        AS is_unbalanced
    FROM running
)
SELECT *
FROM judged
QUALIFY is_unbalanced <> lag(is_unbalanced, 1, false) OVER (PARTITION BY region_a, region_b ORDER BY shipment_id)
