SELECT * FROM current_regions WHERE NOT regexp_matches(location_code || region_code, '[\t\r\n]')
