SELECT requirement,
       row_number() OVER (PARTITION BY requirement ORDER BY gap DESC, region_a, region_b) AS rank,
       region_a, region_b, weight_ab, weight_ba, gap
FROM (
    SELECT requirement, region_a, region_b, sum(weight_ab)::BIGINT AS weight_ab,
           sum(weight_ba)::BIGINT AS weight_ba, abs(sum(weight_ab - weight_ba))::BIGINT AS gap
    FROM routed_shipments JOIN clean_requirements USING (shipment_id)
    WHERE region_a <> region_b
    GROUP BY ALL
)
WHERE gap > 0 AND gap / greatest(weight_ab, weight_ba) >= 0.33e0
QUALIFY rank <= 60
