SELECT *, row_number() OVER (PARTITION BY region_code ORDER BY sent + received DESC, location_code) AS rank
FROM (
    SELECT location_code, region_code, sum(sent)::BIGINT AS sent, sum(received)::BIGINT AS received,
           count(DISTINCT nullif(partner, location_code)) AS n_partners
    FROM (
        SELECT origin, origin_region, destination, weight, 0 FROM routed_shipments
        UNION ALL SELECT destination, destination_region, origin, 0, weight FROM routed_shipments
    ) ends (location_code, region_code, partner, sent, received)
    GROUP BY ALL
)
