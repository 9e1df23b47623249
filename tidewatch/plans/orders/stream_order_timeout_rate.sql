SELECT epoch_ms((t // 300 + step) * 300000) AS window_end, count(*) AS create_count,
    count(*) FILTER (delay IS NULL OR delay >= 900) AS timeout_count, timeout_count / create_count AS timeout_rate,
    avg(delay) FILTER (delay < 900) AS mean_pay_seconds
FROM ${payment_delays}, range(1, 13) AS steps(step)
GROUP BY window_end
