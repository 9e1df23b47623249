-- Every request for a page, with the page that the address moved on to, if any: the graph behind page importance.
SELECT page AS source,
    CASE WHEN lead(t) OVER visitor - t < 1800 THEN nullif(lead(page) OVER visitor, page) END AS target
FROM ${valid_requests}
WHERE is_content AND ip NOT IN ('', '-')
WINDOW visitor AS (PARTITION BY ip ORDER BY t, line_id)
