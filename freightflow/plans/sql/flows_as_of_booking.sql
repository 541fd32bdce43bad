WITH timeline AS (
    SELECT location_code, region_code, changed_at FROM region_changes
    UNION ALL SELECT location_code, region_code, '-infinity'::TIMESTAMP FROM current_regions
)
SELECT o.region_code AS origin_region, d.region_code AS destination_region, count(*) AS n_shipments,
       sum(weight)::BIGINT AS weight
FROM weighed_shipments s
ASOF JOIN timeline o ON o.location_code = s.origin AND s.booked_at >= o.changed_at
ASOF JOIN timeline d ON d.location_code = s.destination AND s.booked_at >= d.changed_at
WHERE o.region_code IS NOT NULL AND d.region_code IS NOT NULL
GROUP BY ALL
