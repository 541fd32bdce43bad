WITH placed AS (
    SELECT weight, o, d
    FROM weighed_shipments
    JOIN moved_regions o ON o.location_code = origin
    JOIN moved_regions d ON d.location_code = destination
)
SELECT origin_region, destination_region, sum(earlier)::BIGINT AS old_weight, sum(later)::BIGINT AS new_weight
FROM (
    SELECT o.old_region, d.old_region, weight, 0 FROM placed
    UNION ALL SELECT o.new_region, d.new_region, 0, weight FROM placed
) both_views (origin_region, destination_region, earlier, later)
WHERE origin_region IS NOT NULL AND destination_region IS NOT NULL
GROUP BY ALL
HAVING old_weight <> new_weight
