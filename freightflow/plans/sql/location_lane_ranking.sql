SELECT *,
       weight_ab <> weight_ba AND abs(weight_ab - weight_ba) / greatest(weight_ab, weight_ba) >= 0.33e0
           AS is_unbalanced,
       row_number() OVER heaviest AS rank,
       sum(weight_ab + weight_ba) OVER heaviest / nullif(sum(weight_ab + weight_ba) OVER (), 0) AS running_share
FROM (
    SELECT least(origin, destination) AS location_a, greatest(origin, destination) AS location_b,
           sum(if(origin < destination, weight, 0))::BIGINT AS weight_ab,
           sum(if(origin > destination, weight, 0))::BIGINT AS weight_ba
    FROM weighed_shipments
    WHERE origin <> destination
    GROUP BY ALL
)
WINDOW heaviest AS (ORDER BY weight_ab + weight_ba DESC, location_a, location_b)
