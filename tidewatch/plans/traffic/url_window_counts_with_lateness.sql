SELECT url, epoch_ms(end_t * 1000) AS window_end,
    count(*) FILTER (latest_t IS NULL OR end_t > latest_t - 10) AS view_count,
    count(*) FILTER (end_t <= latest_t - 10) AS dropped_count
FROM ${request_arrivals}
GROUP BY url, end_t
