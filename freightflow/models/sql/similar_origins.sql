WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY origin) AS size
    FROM (SELECT DISTINCT origin, destination FROM shipments WHERE origin IS NOT NULL AND destination IS NOT NULL)
    QUALIFY size >= 3
)
SELECT a.origin AS origin_a, b.origin AS origin_b, count(*) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON b.destination = a.destination AND a.origin < b.origin
GROUP BY a.origin, b.origin, a.size, b.size
HAVING similarity >= 0.6e0
