WITH moves AS (
    SELECT item_id, lead(item_id) OVER visit AS next_item_id, lead(t) OVER visit - t AS pause
    FROM ${item_actions}
    WHERE behavior = 'pv'
    WINDOW visit AS (PARTITION BY user_id ORDER BY t, event_id)
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, next_item_id)::INTEGER AS rank,
    next_item_id, count(*) AS move_count
FROM moves
WHERE next_item_id <> item_id AND pause < 1800
GROUP BY item_id, next_item_id
QUALIFY rank <= 3
