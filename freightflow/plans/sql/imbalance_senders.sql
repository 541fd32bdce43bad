WITH listed AS (
    SELECT * FROM lane_totals WHERE is_unbalanced ORDER BY gap DESC, region_a, region_b LIMIT 60
), senders AS (
    SELECT region_a, region_b, origin, sum(weight)::BIGINT AS weight
    FROM listed l JOIN routed_shipments USING (region_a, region_b)
    WHERE origin_region = if(l.weight_ab > l.weight_ba, region_a, region_b)
    GROUP BY ALL
)
SELECT region_a, region_b,
       row_number() OVER (PARTITION BY region_a, region_b ORDER BY weight DESC, origin) AS rank,
       origin, weight, weight / sum(weight) OVER (PARTITION BY region_a, region_b) AS share
FROM senders
QUALIFY rank <= 3
