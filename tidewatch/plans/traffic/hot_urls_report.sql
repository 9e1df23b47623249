SELECT window_end,
    repeat('=', 45) || chr(10) || '时间： ' || strftime(window_end, '%Y-%m-%d %H:%M:%S.0') || chr(10)
    || string_agg('No' || rank || ':  URL=' || url || '  流量=' || view_count || chr(10), '' ORDER BY rank)
    || repeat('=', 45) || chr(10) || chr(10) AS report
FROM ${hot_urls_topn}
GROUP BY window_end
