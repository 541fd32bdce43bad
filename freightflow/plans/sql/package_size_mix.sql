WITH classified AS (
    SELECT region_code AS origin_region, p, array_to_string(list_sort([p.x, p.y, p.z]), 'x') AS sides,
           CASE
               WHEN NOT coalesce(p.x > 0 AND p.y > 0 AND p.z > 0 AND p.weight >= 0, false) THEN 'invalid'
               WHEN sides IN ('1x10x15', '15x15x15', '20x50x70', '120x120x120') THEN sides
               ELSE 'custom'
           END AS size_class
    FROM (SELECT origin, unnest(packages) AS p FROM shipments) JOIN current_regions ON location_code = origin
)
SELECT origin_region, size_class, count(*) AS n_packages,
       (sum(p.weight) FILTER (size_class <> 'invalid'))::BIGINT AS weight,
       sum(p.x::DOUBLE * p.y * p.z) FILTER (size_class <> 'invalid') AS volume,
       count(*) / sum(count(*)) OVER (PARTITION BY origin_region) AS share
FROM classified
GROUP BY origin_region, size_class
