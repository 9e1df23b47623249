WITH viewers AS (
    SELECT window_end, rank, item_id, view_count, user_id, min(t) AS first_view
    FROM ${history_ranking} JOIN ${action_views_by_window} USING (window_end, item_id)
    GROUP BY ALL
), outcomes AS (
    SELECT *, EXISTS (
        SELECT 1 FROM ${valid_actions} AS buy
        WHERE buy.behavior = 'buy' AND buy.user_id = viewers.user_id AND buy.item_id = viewers.item_id
            AND buy.t >= first_view AND buy.t < first_view + 3600
    ) AS bought
    FROM viewers
)
SELECT window_end, rank, item_id, view_count, count(user_id) AS viewer_count, count(*) FILTER (bought) AS buyer_count,
    buyer_count / nullif(viewer_count, 0) AS conversion
FROM outcomes
GROUP BY window_end, rank, item_id, view_count
