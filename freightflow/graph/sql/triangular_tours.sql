WITH legs AS (
    SELECT origin, destination, sum(weight)::BIGINT AS weight
    FROM weighed_shipments
    WHERE origin <> destination
    GROUP BY ALL
    HAVING sum(weight) > 0
)
SELECT a.origin AS stop_1, b.origin AS stop_2, c.origin AS stop_3,
       least(a.weight, b.weight, c.weight) AS min_weight, a.weight + b.weight + c.weight AS total_weight
FROM legs a
JOIN legs b ON b.origin = a.destination
JOIN legs c ON c.origin = b.destination AND c.destination = a.origin
WHERE a.origin < b.origin AND a.origin < c.origin
