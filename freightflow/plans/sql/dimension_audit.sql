WITH listed AS (
    SELECT location_code AS code, count(*) AS n, count(DISTINCT region_code) AS n_regions
    FROM locations WHERE location_code IS NOT NULL GROUP BY ALL
), known AS (
    SELECT region_code AS code, count(*) AS n FROM regions WHERE region_code IS NOT NULL GROUP BY ALL
), inhabited AS (
    SELECT region_code AS code, count(*) AS n FROM current_regions GROUP BY ALL
), used AS (
    SELECT unnest([origin, destination]) AS code FROM shipments
)
SELECT 'conflicting_regions' AS problem, code, n FROM listed WHERE n_regions > 1
UNION ALL SELECT 'no_region', code, n FROM listed ANTI JOIN current_regions ON code = location_code
UNION ALL SELECT 'idle_location', code, n FROM listed ANTI JOIN used USING (code)
UNION ALL SELECT 'unlisted_region', code, n FROM inhabited ANTI JOIN known USING (code)
UNION ALL SELECT 'unused_region', code, n FROM known ANTI JOIN inhabited USING (code)
UNION ALL SELECT 'repeated_region', code, n FROM known WHERE n > 1
