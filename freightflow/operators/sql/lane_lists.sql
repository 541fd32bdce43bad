-- The four lists of the lane report of the network.
SELECT section, row_number() OVER (PARTITION BY section ORDER BY metric DESC, region_a, region_b) AS rank,
       region_a, region_b, weight_ab, weight_ba, metric
FROM (
    SELECT *, 'Unbalanced' AS section, gap AS metric FROM lane_totals WHERE is_unbalanced
    UNION ALL BY NAME SELECT *, 'High' AS section, total AS metric FROM banded_lanes WHERE total >= high
    UNION ALL BY NAME SELECT *, 'Low' AS section, total AS metric FROM banded_lanes WHERE total < low
    UNION ALL BY NAME SELECT *, 'Hidden' AS section, total AS metric FROM lane_totals WHERE region_a = region_b
)
QUALIFY section <> 'Unbalanced' OR rank <= 60
