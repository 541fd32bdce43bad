SELECT region_a, region_b, total, row_number() OVER (ORDER BY total DESC, region_a, region_b) AS rank
FROM banded_lanes
WHERE total >= high
