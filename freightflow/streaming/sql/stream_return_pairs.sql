SELECT o.shipment_id AS outward_id, r.shipment_id AS return_id, o.origin, o.destination,
       (epoch_us(r.booked_at) - epoch_us(o.booked_at)) // 1000000 AS wait_seconds
FROM shipments o JOIN shipments r ON r.origin = o.destination AND r.destination = o.origin
WHERE o.origin <> o.destination AND r.booked_at > o.booked_at AND r.booked_at <= o.booked_at + INTERVAL 48 HOUR
