SELECT window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, url)::INTEGER AS rank,
    url, count(*) AS view_count
FROM ${requests_by_window}
GROUP BY window_end, url
QUALIFY rank <= 5
