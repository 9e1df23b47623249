WITH clock AS (
    SELECT epoch_ms(max(t) * 1000) AS as_of FROM ${parsed_behavior} WHERE origin = 'topic' AND reason IS NULL
)
SELECT *
FROM ${stream_hot_items_topn} JOIN clock ON window_end >= as_of - INTERVAL 1 HOUR
