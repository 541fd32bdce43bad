WITH uploaded AS (
    SELECT account_id, count(*) AS n_orders, sum(strlen(line) + 1)::BIGINT AS order_bytes
    FROM input_datasets JOIN order_lines USING (dataset_serial)
    GROUP BY ALL
), produced AS (
    SELECT account_id, count(*) AS n_results,
           first(result_serial ORDER BY r.publish_date DESC, result_id DESC) AS latest_result
    FROM input_datasets JOIN result_datasets r USING (dataset_id)
    GROUP BY ALL
)
SELECT account_id, username,
       (SELECT count(*) FROM input_datasets i WHERE i.account_id = a.account_id) AS n_datasets,
       coalesce(n_orders, 0) AS n_orders, coalesce(order_bytes, 0) AS order_bytes,
       coalesce(n_results, 0) AS n_results, latest_result
FROM accounts a LEFT JOIN uploaded USING (account_id) LEFT JOIN produced USING (account_id)
