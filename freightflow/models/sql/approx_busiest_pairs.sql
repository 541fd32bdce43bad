SELECT origin, destination, count(*) AS n_shipments
FROM shipments
WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY origin, destination
QUALIFY 2000 * count(*) >= sum(count(*)) OVER ()
