-- The true figures behind the estimated viewers per category, day and week.
WITH viewers AS (
    SELECT DISTINCT category_id, epoch_ms(t * 1000)::DATE AS view_date, user_id
    FROM ${valid_actions}
    WHERE behavior = 'pv' AND user_id IS NOT NULL
)
SELECT category_id, event_date, count(*) FILTER (view_date = event_date) AS day_viewers,
    count(DISTINCT user_id) AS week_viewers
FROM (SELECT DISTINCT category_id, view_date AS event_date FROM viewers) JOIN viewers USING (category_id)
WHERE view_date BETWEEN event_date - 6 AND event_date
GROUP BY category_id, event_date
