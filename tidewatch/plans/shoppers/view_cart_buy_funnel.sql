WITH steps AS (
    SELECT epoch_ms(t * 1000)::DATE AS event_date, item_id, user_id, behavior, [t, event_id] AS place
    FROM ${item_actions}
), viewers AS (
    SELECT event_date, item_id, user_id, min(place) AS view_place FROM steps WHERE behavior = 'pv' GROUP BY ALL
), carters AS (
    SELECT event_date, item_id, user_id, min(place) AS cart_place
    FROM steps NATURAL JOIN viewers
    WHERE behavior = 'cart' AND place > view_place
    GROUP BY ALL
), buyers AS (
    SELECT event_date, item_id, user_id, min(place) AS buy_place
    FROM steps NATURAL JOIN carters
    WHERE behavior = 'buy' AND place > cart_place
    GROUP BY ALL
)
SELECT event_date, item_id, count(*) AS viewed, count(cart_place) AS carted, count(buy_place) AS bought
FROM viewers NATURAL LEFT JOIN carters NATURAL LEFT JOIN buyers
GROUP BY event_date, item_id
