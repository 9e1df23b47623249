SELECT ip, epoch_ms((t // 5 + step) * 5000) AS window_end, count(*) AS request_count, count(DISTINCT url) AS url_count
FROM ${parsed_access}, range(1, 13) AS steps(step)
WHERE reason IS NULL AND ip NOT IN ('', '-')
GROUP BY ip, window_end
HAVING count(*) >= 30
