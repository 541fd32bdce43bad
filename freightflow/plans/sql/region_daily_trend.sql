SELECT *, avg(weight) OVER (dates ROWS 6 PRECEDING) AS mean_7d, weight - lag(weight, 7) OVER dates AS week_change
FROM daily_weights
WINDOW dates AS (PARTITION BY origin_region ORDER BY booking_date)
