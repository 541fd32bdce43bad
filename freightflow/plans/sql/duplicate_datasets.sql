SELECT dataset_serial, min(dataset_serial) OVER same AS group_serial, count(*) OVER same AS n_datasets,
       len(lines) AS n_lines
FROM (SELECT dataset_serial, list(line ORDER BY line) AS lines FROM order_lines GROUP BY ALL)
WINDOW same AS (PARTITION BY lines)
QUALIFY n_datasets > 1
