SELECT result_id, result_serial, signature,
       array_to_string(list_sort(list_distinct([tag FOR tag IN tags IF tag <> ''])), ',') AS tags,
       r.publish_date, r.exp_date, dataset_serial, username, strlen(body) AS stored_bytes
FROM result_datasets r
LEFT JOIN input_datasets USING (dataset_id)
LEFT JOIN accounts USING (account_id)
LEFT JOIN result_files USING (result_serial)
