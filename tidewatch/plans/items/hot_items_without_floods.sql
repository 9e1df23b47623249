WITH views AS (
    SELECT DISTINCT * FROM ${valid_actions} WHERE behavior = 'pv' AND item_id IS NOT NULL
), marked AS (
    SELECT item_id, t, 10 <= (
        SELECT count(*) FROM views AS older
        WHERE older.user_id = v.user_id AND older.item_id = v.item_id
            AND (older.t, older.event_id) < (v.t, v.event_id) AND v.t - older.t < 60
    ) AS is_excess
    FROM views AS v
), counts AS (
    SELECT epoch_ms((t // 300 + step) * 300000) AS window_end, item_id,
        count(*) FILTER (NOT is_excess) AS view_count, count(*) FILTER (is_excess) AS excess_count
    FROM marked, range(1, 13) AS steps(step)
    GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id)::INTEGER AS rank,
    item_id, view_count, excess_count
FROM counts
WHERE view_count > 0
QUALIFY rank <= 3
