-- Each typed view once for each of the twelve sliding hours that hold it.
SELECT *, epoch_ms((t // 300 + step) * 300000) AS window_end
FROM ${valid_actions}, range(1, 13) AS steps(step)
WHERE behavior = 'pv'
