WITH RECURSIVE items AS (
    SELECT * FROM clean_requirements WHERE regexp_full_match(requirement, '\w+')
), subsets AS (
    SELECT shipment_id, [requirement] AS words FROM items
    UNION ALL
    SELECT shipment_id, list_append(words, requirement)
    FROM subsets JOIN items USING (shipment_id)
    WHERE requirement > words[-1] AND len(words) < 3
), counts AS (
    SELECT words, count(*) AS n FROM subsets GROUP BY ALL
), together AS (
    SELECT words, requirement AS implied, count(*) AS n_both,
           (SELECT count(DISTINCT shipment_id) FROM items) AS n_all
    FROM subsets JOIN items USING (shipment_id)
    WHERE NOT list_contains(words, requirement)
    GROUP BY words, requirement
)
SELECT array_to_string(t.words, ',') AS given, implied, n_both, n_both / g.n AS confidence,
       confidence / (i.n / n_all) AS lift
FROM together t JOIN counts g ON g.words = t.words JOIN counts i ON i.words = [implied]
WHERE 1000 * n_both >= n_all AND confidence >= 0.5
