SELECT shipment_id, coalesce(len(s.packages), 0) AS n_packages, w.weight,
       CASE
           WHEN n_packages = 0 THEN 'no_packages'
           WHEN len([p FOR p IN s.packages IF p.weight IS NULL]) > 0 THEN 'missing_weight'
           WHEN len([p FOR p IN s.packages IF p.weight < 0]) > 0 THEN 'negative_weight'
       END AS problem
FROM shipments s LEFT JOIN weighed_shipments w USING (shipment_id)
