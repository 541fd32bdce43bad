WITH marked AS (
    SELECT *, booked_at > lag(booked_at) OVER (PARTITION BY origin ORDER BY booked_at) + INTERVAL 30 MINUTE AS is_start
    FROM shipments
    WHERE origin IS NOT NULL AND booked_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY origin ORDER BY booked_at) AS session_no FROM marked
)
SELECT origin, min(booked_at) AS first_at, max(booked_at) AS last_at, count(*) AS n_shipments,
       coalesce(sum(len(packages)), 0)::BIGINT AS n_packages
FROM numbered
GROUP BY origin, session_no
