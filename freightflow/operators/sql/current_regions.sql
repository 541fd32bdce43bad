-- The region of each location's last listing, where that names one.
SELECT location_code, region_code
FROM locations
QUALIFY row_number() OVER (PARTITION BY location_code ORDER BY seq DESC) = 1
    AND location_code IS NOT NULL AND region_code IS NOT NULL
