SELECT region_code FROM regions WHERE NOT regexp_matches(region_code, '[\t\r\n]')
