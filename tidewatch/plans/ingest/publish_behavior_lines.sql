SELECT line_text, count(*) AS message_count
FROM behavior_lines
GROUP BY line_text
