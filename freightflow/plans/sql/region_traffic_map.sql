WITH totals AS (
    SELECT code AS region_code,
           coalesce(sum(weight) FILTER (destination_region <> code), 0)::BIGINT AS outbound,
           coalesce(sum(weight) FILTER (origin_region <> code), 0)::BIGINT AS inbound,
           coalesce(sum(weight) FILTER (origin_region = destination_region), 0)::BIGINT AS inside
    FROM (
        SELECT region_code AS code FROM regions WHERE region_code IS NOT NULL
        UNION SELECT unnest([origin_region, destination_region]) FROM flow_totals
    ) LEFT JOIN flow_totals ON code IN (origin_region, destination_region)
    GROUP BY ALL
)
SELECT *, outbound - inbound AS net_outbound,
       coalesce((outbound + inbound + inside) / nullif(max(outbound + inbound + inside) OVER (), 0), 0) AS shade
FROM totals
