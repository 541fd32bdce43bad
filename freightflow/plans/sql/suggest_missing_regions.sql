WITH partners AS (
    SELECT origin AS location_code, destination AS partner FROM shipments
    UNION SELECT destination, origin FROM shipments
), votes AS (
    SELECT p.location_code, r.region_code, count(r.region_code) AS n_votes
    FROM (SELECT * FROM partners ANTI JOIN current_regions USING (location_code)) p
    LEFT JOIN current_regions r ON r.location_code = p.partner
    WHERE p.location_code IS NOT NULL
    GROUP BY ALL
)
SELECT location_code, region_code AS suggested_region, n_votes,
       (sum(n_votes) OVER (PARTITION BY location_code))::BIGINT AS n_partners
FROM votes
QUALIFY row_number() OVER (PARTITION BY location_code ORDER BY n_votes DESC, region_code) = 1
