SELECT region_code, count(DISTINCT location_code) AS n_locations, count(shipment_id) AS n_shipments
FROM (SELECT DISTINCT region_code FROM regions WHERE region_code IS NOT NULL)
LEFT JOIN current_regions USING (region_code)
LEFT JOIN shipments ON origin = location_code
GROUP BY ALL
