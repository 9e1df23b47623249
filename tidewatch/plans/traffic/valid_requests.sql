-- The well-formed log lines with the method GET, and the page that each URL names.
SELECT line_id, ip, t, url, regexp_extract(url, '^[^?#]*') AS page,
    page <> ''
        AND NOT regexp_matches(page, '\.([cC][sS]{2}|[jJ][sS]([oO][nN])?|[pP][nN][gG]|[jJ][pP][gG]|[iI][cC][oO])$')
        AS is_content
FROM ${parsed_access}
WHERE reason IS NULL AND method = 'GET'
