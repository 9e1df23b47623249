SELECT partition_no, offset_no, t IS NOT NULL AS accepted, user_id, item_id, category_id, behavior,
    epoch_ms(t * 1000) AS ts
FROM behavior_messages
LEFT JOIN (SELECT * FROM ${parsed_behavior} WHERE reason IS NULL) USING (partition_no, offset_no)
