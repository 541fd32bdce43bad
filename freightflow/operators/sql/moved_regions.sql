-- Each location's region before and after all updates.
SELECT location_code, c.region_code AS old_region,
       if(u.update_id IS NULL, c.region_code, u.region_code) AS new_region
FROM current_regions c
FULL JOIN (
    SELECT * FROM region_changes QUALIFY changed_at = max(changed_at) OVER (PARTITION BY location_code)
) u USING (location_code)
