WITH steps AS (
    SELECT dataset_id, dataset_serial, lag(dataset_id) OVER uploads AS previous_id,
           lag(dataset_serial) OVER uploads AS previous_serial
    FROM input_datasets
    WHERE account_id IS NOT NULL
    WINDOW uploads AS (PARTITION BY account_id ORDER BY publish_date, dataset_id)
    QUALIFY previous_id IS NOT NULL
), later AS (
    SELECT * FROM steps JOIN dataset_flows USING (dataset_serial)
), earlier AS (
    SELECT * FROM steps JOIN dataset_flows f ON f.dataset_serial = previous_serial
)
SELECT dataset_id, origin_region, destination_region, previous_id,
       coalesce(earlier.weight, 0) AS previous_weight, coalesce(later.weight, 0) AS weight,
       coalesce(later.weight, 0) - previous_weight AS weight_change
FROM later FULL JOIN earlier USING (dataset_id, previous_id, origin_region, destination_region)
WHERE weight_change <> 0
