SELECT ip, epoch_ms((t // 300000 + step) * 300000) AS window_end,
    count(DISTINCT user_id) FILTER (event_type = 'fail') AS failed_users,
    count(*) FILTER (event_type = 'fail') AS fail_count,
    count(DISTINCT user_id) FILTER (event_type = 'success') AS entered_users
FROM ${valid_logins}, range(1, 13) AS steps(step)
WHERE ip <> ''
GROUP BY ip, window_end
HAVING failed_users >= 5
