SELECT shipment_id, coalesce(len(packages), 0) AS n_packages FROM shipments
