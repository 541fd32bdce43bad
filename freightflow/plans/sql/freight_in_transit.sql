WITH kept AS (
    SELECT destination_region, weight, booked_at::DATE AS first_date,
           least(duration, max(booked_at::DATE) OVER () - booked_at::DATE + 1) AS n_dates
    FROM routed_shipments
    WHERE booked_at IS NOT NULL AND duration >= 1
)
SELECT destination_region, transit_date, count(*) AS n_shipments, sum(weight)::BIGINT AS weight
FROM (SELECT *, first_date + unnest(range(n_dates))::INT AS transit_date FROM kept)
GROUP BY ALL
