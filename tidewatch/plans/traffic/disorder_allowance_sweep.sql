WITH allowances AS (
    SELECT unnest([0, 2, 5, 10, 30, 60, 300]) AS allowed_seconds
), misses AS (
    SELECT allowed_seconds, line_id, count(*) FILTER (end_t <= latest_t - allowed_seconds) AS missed
    FROM allowances, ${request_arrivals}
    GROUP BY allowed_seconds, line_id
)
SELECT allowed_seconds, count(line_id) AS request_count, count(*) FILTER (missed > 0) AS late_count,
    count(*) FILTER (missed = 12) AS lost_count, coalesce(sum(missed), 0)::BIGINT AS missed_windows
FROM allowances LEFT JOIN misses USING (allowed_seconds)
GROUP BY allowed_seconds
