SELECT 'behavior_lines' AS source, line_id, reason, line_text
FROM ${parsed_behavior}
WHERE origin = 'file' AND reason IS NOT NULL
UNION ALL
SELECT 'access_lines', line_id, reason, line_text
FROM ${parsed_access}
WHERE reason IS NOT NULL
