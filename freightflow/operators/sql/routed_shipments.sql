-- Weighed shipments with a region at both ends.
SELECT s.*, o.region_code AS origin_region, d.region_code AS destination_region,
       least(o.region_code, d.region_code) AS region_a,
       greatest(o.region_code, d.region_code) AS region_b,
       if(o.region_code <= d.region_code, weight, 0) AS weight_ab,
       if(o.region_code <= d.region_code, 0, weight) AS weight_ba
FROM weighed_shipments s
JOIN current_regions o ON o.location_code = s.origin
JOIN current_regions d ON d.location_code = s.destination
