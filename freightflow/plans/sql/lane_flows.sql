SELECT region_a, region_b, weight_ab, weight_ba, region_a = region_b AS is_intra FROM lane_totals
