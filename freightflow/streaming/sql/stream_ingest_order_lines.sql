SELECT l.dataset_serial, count(d.line_id) AS n_shipments, count(*) - count(d.line_id) AS n_rejected,
       coalesce(sum(len(packages)), 0)::BIGINT AS n_packages,
       coalesce(sum(list_sum([p[4] FOR p IN packages])), 0)::BIGINT AS weight
FROM order_lines l LEFT JOIN decoded_orders d ON d.line_id = l.line_id
GROUP BY ALL
