SELECT region_a, region_b, weight_ab, weight_ba, gap FROM lane_totals WHERE is_unbalanced
