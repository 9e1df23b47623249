WITH ranking AS ${hot_urls_topn}, previous AS (
    SELECT window_end + INTERVAL 5 SECOND AS window_end, url, rank AS previous_rank FROM ranking
)
SELECT window_end, url, previous_rank, rank,
    CASE
        WHEN previous_rank IS NULL THEN 'entered'
        WHEN rank IS NULL THEN 'left'
        WHEN rank < previous_rank THEN 'up'
        ELSE 'down'
    END AS movement
FROM ranking FULL JOIN previous USING (window_end, url)
WHERE rank IS DISTINCT FROM previous_rank
