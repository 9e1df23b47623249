-- Each view in the files and on the topic once for each of the twelve sliding hours that hold it.
SELECT origin, user_id, item_id, epoch_ms((t // 300 + step) * 300000) AS window_end
FROM ${parsed_behavior}, range(1, 13) AS steps(step)
WHERE reason IS NULL AND behavior = 'pv'
