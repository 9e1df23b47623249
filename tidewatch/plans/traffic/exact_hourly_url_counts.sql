-- The true figures behind the estimated heavy URLs.
SELECT epoch_ms(t // 3600 * 3600000) AS hour_start, url, count(*) AS request_count
FROM ${valid_requests}
GROUP BY ALL
