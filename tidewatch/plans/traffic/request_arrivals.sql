-- Each request in each of its windows, with the greatest time among the lines that arrived before it.
SELECT line_id, url, (t // 5 + step) * 5 AS end_t, latest_t
FROM (
    SELECT *, max(t) OVER (ORDER BY arrived_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_t
    FROM ${parsed_access}
    WHERE reason IS NULL
), range(1, 13) AS steps(step)
WHERE method = 'GET'
