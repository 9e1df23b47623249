WITH actions AS ${item_actions}
SELECT cart.event_id, cart.user_id, cart.item_id, epoch_ms(cart.t * 1000) AS cart_ts,
    CASE WHEN count(buy.t) > 0 THEN 'bought' ELSE 'abandoned' END AS status, epoch_ms(min(buy.t) * 1000) AS buy_ts
FROM actions AS cart
LEFT JOIN actions AS buy
    ON buy.user_id = cart.user_id AND buy.item_id = cart.item_id AND buy.behavior = 'buy'
    AND (buy.t, buy.event_id) > (cart.t, cart.event_id) AND buy.t - cart.t < 3600
WHERE cart.behavior = 'cart'
GROUP BY cart.event_id, cart.user_id, cart.item_id, cart.t
