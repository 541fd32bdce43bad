SELECT region_a, region_b, weight_ab, weight_ba FROM lane_totals WHERE region_a <> region_b
