WITH minutes AS (
    SELECT url, t // 60 AS minute_no, count(*) AS view_count, count(DISTINCT ip) AS ip_count
    FROM ${valid_requests}
    GROUP BY ALL
)
SELECT now.url, epoch_ms(now.minute_no * 60000) AS minute_start, now.view_count,
    coalesce(sum(past.view_count), 0)::BIGINT AS previous_count, now.ip_count
FROM minutes AS now
LEFT JOIN minutes AS past ON past.url = now.url AND past.minute_no BETWEEN now.minute_no - 60 AND now.minute_no - 1
WHERE now.view_count >= 10
GROUP BY now.url, now.minute_no, now.view_count, now.ip_count
HAVING 12 * now.view_count > previous_count
