WITH alerts AS (
    SELECT user_id, ts, ip, true AS is_burst FROM ${login_fail_burst}
    UNION ALL
    SELECT user_id, first_ts, first_ip, false FROM ${login_fail_sequence}
), starts AS (
    SELECT user_id, ts AS first_ts
    FROM alerts
    QUALIFY coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 900 SECOND, true)
)
SELECT alerts.user_id, first_ts, max(ts) AS last_ts, count(*) FILTER (is_burst) AS burst_alerts,
    count(*) FILTER (NOT is_burst) AS sequence_alerts, count(DISTINCT ip) AS ip_count
FROM alerts ASOF JOIN starts ON alerts.user_id = starts.user_id AND ts >= first_ts
GROUP BY alerts.user_id, first_ts
