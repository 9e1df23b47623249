-- The true figures behind the estimated viewers per sliding hour.
SELECT window_end, count(*) AS view_count, count(DISTINCT user_id) AS viewers
FROM ${line_views_by_window}
WHERE origin = 'topic'
GROUP BY window_end
