-- Each request once for each of the twelve sliding minutes that hold it.
SELECT *, epoch_ms((t // 5 + step) * 5000) AS window_end
FROM ${valid_requests}, range(1, 13) AS steps(step)
