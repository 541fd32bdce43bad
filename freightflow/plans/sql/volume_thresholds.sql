SELECT DISTINCT min_total, max_total, high, low FROM banded_lanes
