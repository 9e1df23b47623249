SELECT buy.event_id, buy.user_id, item_id, epoch_ms(buy.t * 1000) AS buy_ts, count(*) AS fail_count,
    epoch_ms(max(failure.t)) AS last_fail_ts
FROM (SELECT DISTINCT * FROM ${valid_actions} WHERE behavior = 'buy') AS buy
JOIN ${valid_logins} AS failure ON failure.user_id = buy.user_id AND buy.t * 1000 - failure.t BETWEEN 0 AND 899999
WHERE event_type = 'fail'
GROUP BY buy.event_id, buy.user_id, item_id, buy.t
HAVING count(*) >= 3
