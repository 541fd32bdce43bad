WITH weekly AS (
    SELECT origin_region AS from_region, destination_region AS to_region,
           date_trunc('week', booked_at)::DATE AS week, sum(weight) AS weight
    FROM routed_shipments
    WHERE booked_at IS NOT NULL AND origin_region <> destination_region
    GROUP BY ALL
), leaning AS (
    SELECT f.*, f.weight - coalesce(b.weight, 0) AS gap,
           f.week - 7 * (row_number() OVER (PARTITION BY f.from_region, f.to_region ORDER BY f.week))::INT AS run
    FROM weekly f
    LEFT JOIN weekly b ON b.from_region = f.to_region AND b.to_region = f.from_region AND b.week = f.week
    WHERE gap > 0 AND gap / f.weight >= 0.33e0
)
SELECT from_region, to_region, min(week) AS first_week, max(week) AS last_week, count(*) AS n_weeks,
       sum(gap)::BIGINT AS gap
FROM leaning
GROUP BY from_region, to_region, run
HAVING count(*) >= 3
