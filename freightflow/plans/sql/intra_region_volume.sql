SELECT region_a AS region_code, total AS weight, row_number() OVER (ORDER BY total DESC, region_a) AS rank
FROM lane_totals
WHERE region_a = region_b
