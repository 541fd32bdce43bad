WITH entries AS (
    SELECT 'input' AS kind, dataset_id AS entry_id, dataset_serial AS serial, exp_date, false AS lost_input,
           coalesce(n_locations + n_regions + n_orders, 0) AS n_rows
    FROM input_datasets LEFT JOIN dataset_totals USING (dataset_serial)
    UNION ALL
    SELECT 'result', result_id, result_serial, exp_date,
           dataset_id IN (SELECT dataset_id FROM input_datasets WHERE exp_date < DATE '2024-04-01'),
           (SELECT count(*) FROM result_files f WHERE f.result_serial = r.result_serial)
    FROM result_datasets r
), judged AS (
    SELECT *, exp_date < DATE '2024-04-01' AS is_expired FROM entries
)
SELECT kind, entry_id, CASE WHEN is_expired THEN 'deleted' WHEN lost_input THEN 'detached' ELSE 'kept' END AS outcome,
       if(is_expired, n_rows, 0) AS rows_deleted,
       if(bool_or(is_expired) OVER (PARTITION BY kind, serial), 0, n_rows) AS rows_left
FROM judged
