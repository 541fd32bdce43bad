SELECT location_code, region_code, changed_at,
       count(DISTINCT update_id) OVER (PARTITION BY location_code) AS n_updates
FROM location_updates
WHERE location_code IS NOT NULL AND changed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_code ORDER BY changed_at DESC, update_id DESC) = 1
