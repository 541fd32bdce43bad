-- Each region's outgoing weight on every date from the first booking to the last.
WITH dated AS (
    SELECT origin_region, booked_at::DATE AS booking_date, weight
    FROM routed_shipments
    WHERE booked_at IS NOT NULL
), calendar AS (
    SELECT origin_region,
           unnest((SELECT generate_series(min(booking_date), max(booking_date), INTERVAL 1 DAY) FROM dated))::DATE
               AS booking_date
    FROM (SELECT DISTINCT origin_region FROM dated)
)
SELECT origin_region, booking_date, coalesce(sum(weight), 0)::BIGINT AS weight
FROM calendar LEFT JOIN dated USING (origin_region, booking_date)
GROUP BY ALL
