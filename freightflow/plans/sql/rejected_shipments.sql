SELECT line_id, dataset_serial, line, reason FROM checked_orders WHERE reason IS NOT NULL
