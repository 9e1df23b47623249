SELECT window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, page)::INTEGER AS rank,
    page, count(*) AS view_count
FROM ${requests_by_window}
WHERE is_content
GROUP BY window_end, page
QUALIFY rank <= 5
