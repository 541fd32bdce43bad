-- The one update that applies for each location and time.
SELECT *
FROM location_updates
WHERE location_code IS NOT NULL AND changed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_code, changed_at ORDER BY update_id DESC) = 1
