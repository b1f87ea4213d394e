SELECT feed, gap_start, gap_end, datediff('microsecond', gap_start, gap_end) // 1000000 AS gap_seconds
FROM (
    SELECT feed, lag(fetched_at) OVER (PARTITION BY feed ORDER BY fetched_at) AS gap_start,
           fetched_at AS gap_end
    FROM fetches
)
WHERE gap_end > gap_start + INTERVAL 1 HOUR
