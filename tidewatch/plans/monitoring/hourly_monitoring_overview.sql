WITH findings AS (
    SELECT epoch_ms(t // 3600 * 3600000) AS ts, item_id, count(*) AS item_views
    FROM ${valid_actions}
    WHERE behavior = 'pv' AND item_id IS NOT NULL
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT epoch_ms(t // 3600 * 3600000) AS ts, url, count(*) AS url_views FROM ${valid_requests} GROUP BY ALL
    UNION ALL BY NAME
    SELECT ts, 'burst' AS kind FROM ${login_fail_burst}
    UNION ALL BY NAME
    SELECT first_ts AS ts, 'sequence' AS kind FROM ${login_fail_sequence}
    UNION ALL BY NAME
    SELECT created_ts AS ts, status AS kind FROM ${order_payment_status}
)
SELECT date_trunc('hour', ts) AS hour_start,
    first(item_id ORDER BY item_views DESC NULLS LAST, item_id) AS top_item_id, max(item_views) AS top_item_views,
    first(url ORDER BY url_views DESC NULLS LAST, url) AS top_url, max(url_views) AS top_url_views,
    count(*) FILTER (kind = 'burst') AS burst_alerts, count(*) FILTER (kind = 'sequence') AS sequence_alerts,
    count(*) FILTER (kind IN ('success', 'timeout')) AS create_count,
    count(*) FILTER (kind = 'timeout') AS timeout_count
FROM findings
GROUP BY hour_start
