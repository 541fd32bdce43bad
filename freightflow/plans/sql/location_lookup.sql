SELECT location_code, region_code FROM current_regions
