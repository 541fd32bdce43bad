SELECT coalesce(sum(len(packages)), 0)::BIGINT AS n_packages FROM shipments
