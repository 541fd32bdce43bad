SELECT origin_region, destination_region, n_shipments, weight FROM flow_totals
