SELECT booked_at::DATE AS booking_date, count(*) AS n_shipments,
       count(*) FILTER (lateness > 600) AS n_late, max(lateness) AS max_lateness
FROM (
    SELECT booked_at,
           (max(epoch_us(booked_at)) OVER (ORDER BY shipment_id) - epoch_us(booked_at)) // 1000000 AS lateness
    FROM shipments
    WHERE booked_at IS NOT NULL
)
GROUP BY ALL
