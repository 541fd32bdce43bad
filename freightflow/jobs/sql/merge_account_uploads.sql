WITH usable AS (
    SELECT 'orders' AS relation, dataset_serial, line_id, line FROM checked_orders WHERE reason IS NULL
    UNION ALL
    SELECT 'locations', dataset_serial, line_id, line FROM location_lines WHERE len(string_split(line, chr(9))) = 2
    UNION ALL
    SELECT 'regions', dataset_serial, line_id, line FROM region_lines
), per_upload AS (
    SELECT account_id, relation, line, publish_date, dataset_id, count(*) AS n, max(line_id) AS last_id
    FROM usable JOIN input_datasets USING (dataset_serial) WHERE account_id IS NOT NULL GROUP BY ALL
), per_line AS (
    SELECT account_id, relation, line, max(n) AS most, min({'day': publish_date, 'id': dataset_id}) AS earliest,
           max({'day': publish_date, 'id': dataset_id, 'line': last_id}) AS latest
    FROM per_upload GROUP BY ALL
)
SELECT account_id, relation, line, if(relation = 'orders', most, 1) AS n_copies, earliest.id AS first_dataset_id
FROM per_line
QUALIFY relation <> 'locations'
     OR latest = max(latest) OVER (PARTITION BY account_id, relation, split_part(line, chr(9), 1))
