WITH lanes AS (
    SELECT dataset_serial, least(origin_region, destination_region) AS region_a,
           greatest(origin_region, destination_region) AS region_b,
           sum(if(origin_region <= destination_region, weight, 0))::BIGINT AS weight_ab,
           sum(if(origin_region > destination_region, weight, 0))::BIGINT AS weight_ba,
           sum(weight)::BIGINT AS total
    FROM dataset_flows
    GROUP BY ALL
), crossing AS (
    SELECT *, abs(weight_ab - weight_ba) AS gap, min(total) OVER (PARTITION BY dataset_serial) AS least_total,
           max(total) OVER (PARTITION BY dataset_serial) AS most_total
    FROM lanes
    WHERE region_a <> region_b
), listed AS (
    SELECT *, 'Hidden' AS section, total AS metric FROM lanes WHERE region_a = region_b
    UNION ALL BY NAME SELECT *, 'Unbalanced' AS section, gap AS metric FROM crossing
    WHERE gap > 0 AND gap / greatest(weight_ab, weight_ba) >= 0.33e0
    UNION ALL BY NAME SELECT *, 'High' AS section, total AS metric FROM crossing
    WHERE total >= most_total - (most_total - least_total) * 0.37e0
    UNION ALL BY NAME SELECT *, 'Low' AS section, total AS metric FROM crossing
    WHERE total < least_total + (most_total - least_total) * 0.016e0
)
SELECT dataset_serial, section,
       row_number() OVER (PARTITION BY dataset_serial, section ORDER BY metric DESC, region_a, region_b) AS rank,
       region_a, region_b, weight_ab, weight_ba, metric
FROM listed
QUALIFY section <> 'Unbalanced' OR rank <= 60
