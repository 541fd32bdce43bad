SELECT *, median(abs(weight - usual)) OVER (PARTITION BY origin_region, isodow(booking_date)) AS spread
FROM (
    SELECT *, median(weight) OVER (PARTITION BY origin_region, isodow(booking_date)) AS usual FROM daily_weights
)
QUALIFY spread > 0 AND abs(weight - usual) > 5 * spread
