-- The standing JSON records of the partner's reports. `r` maps each member, each member of a
-- nested object and each parameter of a query string to its clean text, by its dotted path.
WITH objects AS (
    SELECT feed, file_path, line_no, if(json_valid(line), line, 'null')::JSON AS doc
    FROM landed_lines
    WHERE feed IN ('install', 'click', 'impression')
    QUALIFY feed = 'install' OR landed_at = max(landed_at) OVER (
        PARTITION BY feed, regexp_replace(file_path, '[^/]*$', ''))
), members AS (
    SELECT file_path, line_no, replace(node.fullkey[3:], '"', '') AS path,
           node.atom ->> '$' AS text
    FROM objects, json_tree(doc) AS node
    WHERE node.type NOT IN ('OBJECT', 'ARRAY')
), parameters AS (
    SELECT file_path, line_no, path || '.' || split_part(pair, '=', 1) AS path,
           url_decode(replace(regexp_extract(pair, '(?s)=(.*)', 1), '+', ' ')) AS text
    FROM members, unnest(string_split(text, '&')) AS pairs(pair)
    WHERE regexp_full_match(path, '\w+_(original_request|identifiers)')
), fields AS (
    SELECT file_path, line_no, map(list(path), list(nullif(replace(text, chr(10), ''), ''))) AS r
    FROM (FROM members UNION ALL FROM parameters)
    GROUP BY ALL
)
SELECT feed, file_path, line_no, split_part(file_path, '/', 2) AS app_name,
       split_part(file_path, '/', 3) AS platform, r
FROM objects LEFT JOIN fields USING (file_path, line_no)
WHERE json_type(doc) = 'OBJECT'
