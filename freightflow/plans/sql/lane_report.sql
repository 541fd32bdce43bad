SELECT * FROM lane_lists
