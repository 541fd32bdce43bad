SELECT region_a, region_b, weight_ab, weight_ba, gap,
       row_number() OVER (ORDER BY gap DESC, region_a, region_b) AS rank
FROM lane_totals
WHERE is_unbalanced
QUALIFY rank <= 60
