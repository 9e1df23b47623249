WITH log AS (
    SELECT line_id, epoch_ms(t * 1000) AS ts, url, epoch_us(arrived_at) // 3600000000 AS delivery
    FROM ${parsed_access}
    WHERE reason IS NULL
), marked AS (
    SELECT line_id, ts, url,
        max(ts) OVER (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND
            AS watermark_ts
    FROM log
)
SELECT *, CASE WHEN ts < watermark_ts THEN 'late' ELSE 'on_time' END AS route
FROM marked
