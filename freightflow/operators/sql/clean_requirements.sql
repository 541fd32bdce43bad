-- Each shipment's distinct requirements, without surrounding spaces and ASCII capitals.
SELECT DISTINCT shipment_id,
       translate(trim(word, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS requirement
FROM (SELECT shipment_id, unnest(requirements) AS word FROM shipments)
WHERE trim(word, ' ') <> ''
