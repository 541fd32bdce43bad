SELECT role, location_code, count(*) AS n_shipments
FROM (
    SELECT 'origin' AS role, origin AS location_code FROM shipments
    UNION ALL SELECT 'destination', destination FROM shipments
) ANTI JOIN current_regions USING (location_code)
GROUP BY ALL
