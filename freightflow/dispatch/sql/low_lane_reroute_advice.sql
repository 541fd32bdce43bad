WITH busy AS (
    SELECT unnest([region_a, region_b]) AS region, unnest([region_b, region_a]) AS via_region, total
    FROM banded_lanes
    WHERE total >= low
), transfers AS (
    SELECT a.region AS region_a, b.region AS region_b, via_region, least(a.total, b.total) AS strength
    FROM busy a JOIN busy b USING (via_region)
)
SELECT region_a, region_b, total, via_region, strength
FROM banded_lanes LEFT JOIN transfers USING (region_a, region_b)
WHERE total < low
QUALIFY row_number() OVER (PARTITION BY region_a, region_b ORDER BY strength DESC, via_region) = 1
