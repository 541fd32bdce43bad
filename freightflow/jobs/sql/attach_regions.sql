SELECT shipment_id, origin, destination, o.region_code AS origin_region, d.region_code AS destination_region
FROM shipments
JOIN current_regions o ON o.location_code = origin
JOIN current_regions d ON d.location_code = destination
