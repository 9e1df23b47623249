WITH marked AS (
    SELECT *,
        lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end)
            IS DISTINCT FROM window_end - INTERVAL 5 MINUTE AS is_start
    FROM ${history_ranking}
), numbered AS (
    SELECT *, max(window_end) FILTER (is_start) OVER (PARTITION BY item_id ORDER BY window_end) AS first_window_end
    FROM marked
)
SELECT item_id, first_window_end, max(window_end) AS last_window_end, count(*) AS window_count,
    min(rank) AS best_rank, max(view_count) AS peak_views
FROM numbered
GROUP BY item_id, first_window_end
