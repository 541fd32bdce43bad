WITH kept AS (
    SELECT * FROM routed_shipments WHERE origin_region <> destination_region AND booked_at IS NOT NULL
), arrivals AS (
    SELECT *, booked_at + to_days(duration::INT) AS due_at FROM kept WHERE duration BETWEEN 0 AND 365
)
SELECT a.shipment_id, a.due_at, r.shipment_id AS return_id, r.weight AS return_weight
FROM arrivals a
LEFT JOIN kept r ON r.origin_region = a.destination_region AND r.destination_region = a.origin_region
    AND r.booked_at BETWEEN a.due_at AND a.due_at + INTERVAL 48 HOUR
QUALIFY row_number() OVER (PARTITION BY a.shipment_id ORDER BY r.booked_at, r.shipment_id) = 1
