WITH moves AS (
    SELECT *
    FROM (
        SELECT location_code, region_code, changed_at AS valid_from FROM region_changes
        UNION ALL SELECT location_code, region_code, NULL FROM current_regions
    )
    QUALIFY region_code IS DISTINCT FROM
        lag(region_code) OVER (PARTITION BY location_code ORDER BY valid_from NULLS FIRST)
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY location_code ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM moves
)
SELECT location_code, row_number() OVER (PARTITION BY location_code ORDER BY valid_from NULLS FIRST) AS period_no,
       region_code, valid_from, valid_to
FROM periods
WHERE region_code IS NOT NULL
