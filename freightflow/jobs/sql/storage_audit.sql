WITH sharded AS (
    SELECT dataset_serial FROM order_lines WHERE shard BETWEEN 0 AND 5 GROUP BY ALL HAVING count(DISTINCT shard) = 6
)
SELECT 'input' AS kind, dataset_serial AS serial, 'no_files' AS problem
FROM input_datasets ANTI JOIN dataset_totals USING (dataset_serial)
UNION SELECT 'input', dataset_serial, 'not_catalogued'
FROM dataset_totals ANTI JOIN input_datasets USING (dataset_serial)
UNION SELECT 'input', dataset_serial, 'no_regions' FROM dataset_totals WHERE n_regions = 0
UNION SELECT 'input', dataset_serial, 'no_locations' FROM dataset_totals WHERE n_locations = 0
UNION SELECT 'input', dataset_serial, 'missing_shards' FROM dataset_totals ANTI JOIN sharded USING (dataset_serial)
UNION SELECT 'result', result_serial, 'no_files' FROM result_datasets ANTI JOIN result_files USING (result_serial)
UNION SELECT 'result', result_serial, 'not_catalogued'
FROM result_files ANTI JOIN result_datasets USING (result_serial)
