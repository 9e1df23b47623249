SELECT line_id, user_id, item_id, category_id, behavior, epoch_ms(t * 1000) AS ts
FROM ${parsed_behavior}
WHERE origin = 'file' AND reason IS NULL
