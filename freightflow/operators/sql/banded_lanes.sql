-- Lanes between regions with the High and Low thresholds.
SELECT *,
       max_total - (max_total - min_total) * 0.37e0 AS high,
       min_total + (max_total - min_total) * 0.016e0 AS low,
       CASE WHEN total >= high THEN 'High' WHEN total < low THEN 'Low' ELSE 'Middle' END AS band
FROM (
    SELECT *, min(total) OVER () AS min_total, max(total) OVER () AS max_total
    FROM lane_totals
    WHERE region_a <> region_b
)
